"""Session helpers."""

from subscriber_analytics.session import MIB, sizing_conf


def test_sizing_scales_shuffle_partitions_with_input():
    small = sizing_conf(10 * MIB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    large = sizing_conf(100 * 1024 ** 4, total_cores=8000)
    assert large["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (512 * MIB))
    mid = sizing_conf(1024 ** 4, total_cores=400)
    assert int(mid["spark.sql.shuffle.partitions"]) == 1024 ** 4 // (512 * MIB)
    assert mid["spark.sql.files.maxPartitionBytes"] == str(256 * MIB)


def test_checkpoint_dir_comes_from_the_session(spark):
    from subscriber_analytics.session import checkpoint_dir
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
