"""Models over billing and usage: usage segments by clustering, churn
propensity by logistic regression and its held-out quality, and a
per-customer data forecast.

Features are built with DataFrame aggregations; training and scoring use
Spark MLlib, whose estimators run as distributed jobs over the feature
table.  Only model parameters (a few centroids or coefficients) ever reach
the Spark driver.
"""

from __future__ import annotations

import calendar

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import in_month, month_start, month_text, shift_month, zero_if_null
from subscriber_analytics.operators.relational import join_match_flag, measure_sums
from subscriber_analytics.operators.windows import numbered_rows
from subscriber_analytics.plans.ingest import clean_usage
from subscriber_analytics.schemas import USAGE_MEASURES
from subscriber_analytics.session import checkpointed

SEGMENT_FEATURES = ["data_share", "sms_share", "voice_share", "log_activity"]
IDLE = "idle"


def monthly_customer_usage(usage: DataFrame) -> DataFrame:
    """Per customer and month: totals of clean usage (latest version per
    line and day, exact repeats once), days with a record (``active_days``)
    and records with a reading above zero (``used_days``)."""
    clean = clean_usage(usage)
    return clean.groupBy("customer_id", "usage_month").agg(
        F.countDistinct("usage_date").alias("active_days"),
        F.count_if(F.greatest(*USAGE_MEASURES) > 0).alias("used_days"), *measure_sums(USAGE_MEASURES))


def activity() -> dict[str, Column]:
    """Usage of data, SMS and calls in comparable units: 1 GB of data, 100
    SMS, 100 minutes."""
    return {"data": F.col("data_mb") / 1024.0, "sms": F.col("sms") / 100.0,
            "voice": (F.col("mobile_min") + F.col("landline_min")) / 100.0}


def usage_mix(monthly: DataFrame) -> DataFrame:
    """``monthly`` usage with the share of each kind of use in the total
    activity and the log of that total."""
    units = activity()
    total = units["data"] + units["sms"] + units["voice"]
    return monthly.select("*", *[F.when(total > 0, units[k] / total).otherwise(0.0).alias(f"{k}_share") for k in units],
                          F.log1p(total).alias("log_activity"))


def with_segments(mix: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40, idle_below: float = 0.1) -> DataFrame:
    """Cluster the rows of ``mix`` by usage mix and activity with k-means and
    name each cluster by its centre.

    A centre with an activity below ``idle_below`` (about 100 MB, 10 SMS or
    10 minutes a month) is ``idle``, as is any row without use.  Others are
    ``data-heavy``, ``voice-heavy`` or ``sms-heavy`` by their largest share,
    or ``mixed`` when no share reaches one half.
    """
    # Read by every k-means iteration: computed and stored once.
    mix = checkpointed(mix)
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw").transform(mix)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    centres = clustered.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES])
    named = centres.select(
        "cluster",
        F.when(F.col("log_activity") < F.log1p(F.lit(idle_below)), IDLE)
        .when(F.col("data_share") >= 0.5, "data-heavy")
        .when(F.col("voice_share") >= 0.5, "voice-heavy")
        .when(F.col("sms_share") >= 0.5, "sms-heavy")
        .otherwise("mixed").alias("segment"))
    # k rows, one per cluster.
    return (clustered.join(F.broadcast(named), "cluster").drop("raw", "features")
            .withColumn("segment", F.when(F.col("log_activity") > 0, F.col("segment")).otherwise(IDLE)))


def usage_segments(usage: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Customers clustered by their average monthly usage and named as in
    :func:`with_segments`."""
    average = monthly_customer_usage(usage).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"), *[F.avg(m).alias(m) for m in USAGE_MEASURES])
    return with_segments(usage_mix(average), k, seed, max_iter).select(
        "customer_id", "segment", F.col("cluster").cast("int").alias("cluster"), "months",
        *USAGE_MEASURES, *SEGMENT_FEATURES)


def customer_month_segments(usage: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """The segment of every customer in every month they have a usage record
    in.  All months are clustered together, so equal usage gives the same
    segment in any month.  A customer whose records were all replaced by
    another customer's has no use."""
    seen = usage.select("customer_id", month_text("usage_date").alias("usage_month")).distinct()
    monthly = seen.join(monthly_customer_usage(usage), ["customer_id", "usage_month"], "left").fillna(0)
    return with_segments(usage_mix(monthly), k, seed).select("customer_id", "usage_month", "segment")


def segment_migration(usage: DataFrame, first: str = "2026-02", last: str = "2026-06") -> DataFrame:
    """Customers per move between the segments of one month and the next,
    with their share of all customers who come from the same segment.

    ``from_segment`` is null for customers who start and ``to_segment`` for
    those who stop using the service.
    """
    nothing = F.lit(None).cast("string")
    month = F.to_date(F.concat("usage_month", F.lit("-01")))
    sides = F.array(
        F.struct(F.col("usage_month").alias("month"), nothing.alias("was"), F.col("segment").alias("now")),
        F.struct(month_text(F.add_months(month, 1)).alias("month"), F.col("segment").alias("was"), nothing.alias("now")))
    moves = (customer_month_segments(usage).select("customer_id", F.inline(sides))
             .where(F.col("month").between(first, last))
             .groupBy("customer_id", "month").agg(F.max("was").alias("from_segment"), F.max("now").alias("to_segment"))
             .groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))
    origin = Window.partitionBy("month", "from_segment")
    return moves.withColumn("share", F.col("customers") / F.sum("customers").over(origin))


CHURN_FEATURES = ["lines", "amount", "offers", "null_offer_lines", "tenure_months", "amount_change",
                  "active_days", "data_mb", "sms", "mobile_min", "landline_min"]


def customer_month_features(invoices: DataFrame, usage: DataFrame) -> DataFrame:
    """Per customer and billing month: bill, tenure and usage features, and
    whether the customer is billed again the month after (``churned`` when
    not)."""
    month = month_text("invoice_date")
    bills = invoices.groupBy("customer_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("double").alias("amount"),
        F.countDistinct("offer_id").alias("offers"),
        F.count_if(F.col("offer_id").isNull()).alias("null_offer_lines"))
    w = Window.partitionBy("customer_id").orderBy("month")
    bills = (bills.withColumn("tenure_months", F.row_number().over(w))
             .withColumn("amount_change", F.col("amount") - F.coalesce(F.lag("amount").over(w), F.col("amount")))
             .withColumn("next_billed", F.lead("month").over(w)))
    month_after = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM")
    bills = bills.withColumn("churned", (F.col("next_billed").isNull() | (F.col("next_billed") != month_after))
                             .cast("double"))
    used = monthly_customer_usage(usage).withColumnRenamed("usage_month", "month")
    features = bills.join(used, ["customer_id", "month"], "left")
    return features.select("customer_id", "month", "churned",
                           *[zero_if_null(c).cast("double").alias(c) for c in CHURN_FEATURES])


def churn_propensity(invoices: DataFrame, usage: DataFrame, score_month: str = "2026-06",
                     train_months: int = 4, seed: int = 11) -> DataFrame:
    """Probability that each customer billed in ``score_month`` is not
    billed the month after.

    A logistic regression is trained on the ``train_months`` months before
    ``score_month``, whose following month is known, and applied to the
    customers of ``score_month``.
    """
    # Read once per optimiser iteration: materialise the feature table first.
    first = shift_month(score_month, -train_months)
    recent = usage.where(F.col("usage_date").between(F.lit(month_start(first)), F.last_day(F.lit(month_start(score_month)))))
    features = checkpointed(customer_month_features(invoices, recent))
    train = features.filter((F.col("month") >= first) & (F.col("month") < score_month))
    score = features.filter(F.col("month") == score_month)
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        assembler.transform(train))
    model = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01).fit(
        scaler.transform(assembler.transform(train)))
    scored = model.transform(scaler.transform(assembler.transform(score)))
    return scored.select("customer_id", F.lit(score_month).alias("month"),
                         vector_to_array("probability")[1].alias("churn_probability"),
                         *CHURN_FEATURES)


def churn_model_quality(invoices: DataFrame, usage: DataFrame, month: str = "2026-05", bands: int = 10) -> DataFrame:
    """How well churn scores foretell who leaves after ``month``, whose
    outcome is known.

    The model is trained and applied to rows dated up to ``month`` only; the
    next month's invoices just tell who stayed.  Customers sorted by score
    form ``bands`` equal bands, 1 lowest, each with its churn rate beside its
    mean score.  ``auc`` is the chance that a customer who left scored above
    one who stayed (ties count half), null when either group is empty.
    """
    after = month_start(shift_month(month, 1))
    scores = churn_propensity(invoices.where(F.col("invoice_date") < F.lit(after)),
                              usage.where(F.col("usage_date") < F.lit(after)), month).select(
        "customer_id", F.col("churn_probability").alias("score"))
    stayed = invoices.where(in_month("invoice_date", shift_month(month, 1)))
    judged = numbered_rows(join_match_flag(scores, stayed, ["customer_id"], "stayed"), ["score", "customer_id"], "place")
    judged = checkpointed(judged.withColumn("label", (~F.col("stayed")).cast("double")))
    size = judged.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("churned")).first()
    auc = None
    if size.churned and size.churned < size.n:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(judged)
    # The first n % bands bands hold one customer more than the others.
    small, larger = divmod(size.n, bands)
    place = F.col("place") - 1
    in_larger = larger * (small + 1)
    band = F.when(place < in_larger, F.floor(place / (small + 1))).otherwise(
        larger + F.floor((place - in_larger) / max(small, 1))) + 1
    return judged.groupBy(band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("label").cast("bigint").alias("churned"),
        F.avg("label").alias("churn_rate"), F.round(F.avg("score"), 12).alias("mean_probability"),
        F.lit(auc).cast("double").alias("auc"))


def next_month_data_forecast(usage: DataFrame, last_month: str = "2026-06") -> DataFrame:
    """Each customer's mobile data for the month after ``last_month``.

    The daily data rate of each month (clean usage total over the month's
    days) since the customer's first one, months without usage counting as
    zero, is fitted with a least-squares line.  The line's value one month
    on, times that month's days, is the forecast, never below 0.  A customer
    without any data in ``last_month`` has stopped and is forecast 0.  The
    fit is closed-form from a few sums per customer, so it is one aggregation.
    """
    target = shift_month(last_month, 1)
    start = month_start(target)
    target_days = calendar.monthrange(start.year, start.month)[1]
    monthly = monthly_customer_usage(usage.where(F.col("usage_date") < F.lit(start)))
    first_day = F.to_date(F.concat(F.col("usage_month"), F.lit("-01")))
    x = F.months_between(first_day, F.lit(month_start(last_month))).cast("double")
    rate = F.col("data_mb") / F.dayofmonth(F.last_day(first_day))
    points = monthly.select("customer_id", x.alias("x"), rate.alias("y"), "data_mb")
    fit = points.groupBy("customer_id").agg(
        (1 - F.min("x")).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.when(F.col("x") == 0, F.col("data_mb")).otherwise(0)).alias("last_month_data_mb"))
    # The months are x = 1 - n, ..., -1, 0.
    n = F.col("n")
    sx, sxx = -n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)).otherwise(0.0)
    next_rate = F.greatest((F.col("sy") - slope * sx) / n + slope, F.lit(0.0))
    return fit.select(
        "customer_id", n.cast("bigint").alias("history_months"), "last_month_data_mb",
        F.lit(target).alias("forecast_month"),
        slope.alias("trend_mb_per_day"),
        F.when(F.col("last_month_data_mb") > 0, F.round(next_rate * target_days)).otherwise(0).cast("bigint")
        .alias("forecast_data_mb"))
