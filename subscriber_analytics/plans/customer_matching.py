"""Finding the same person in two customer lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
# Names up to this length meet in their shortened forms, longer ones in their parts.
SHORT_NAME = 40


def plain_name(name: str | Column) -> Column:
    """A name without differences in case or white space; blank is null."""
    text = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.when(text != "", text)


def _shortened(texts: Column) -> Column:
    """Every text of an array with each of its characters left out in turn."""
    def without_one(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.flatten(F.transform(F.filter(texts, lambda t: t != ""), without_one)))


def shared_forms(name: str = "name") -> Column:
    """Forms of a name of which two names within two edits share one.

    Two edits leave a common text that either name has when up to two of its
    characters are left out.  Only names that are alike have such a text in
    common, so a frequent surname puts nobody in a large group.
    """
    once = _shortened(F.array(name))
    return F.array_distinct(F.concat(F.array(name), once, _shortened(once)))


def _third(name: Column, length: Column, part: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the three parts of a name of
    ``length`` characters."""
    start = F.floor(length * part / 3).cast("int")
    return start, F.floor(length * (part + 1) / 3).cast("int") - start


def _long_keys(name: str, probe: bool) -> Column:
    """Parts of a long name.  Of three parts, two edits leave one unchanged,
    moved by two characters at most.  A probing name looks for the parts of
    names up to two characters shorter or longer."""
    text, length, keys = F.col(name), F.length(name), []
    for part in range(3):
        for other in range(-EDITS, EDITS + 1) if probe else [0]:
            start, size = _third(text, length + other, part)
            for moved in range(-EDITS, EDITS + 1) if probe else [0]:
                found = F.substring(text, start + moved + 1, size)
                keys.append(F.when(start + moved >= 0, F.struct((length + other).alias("n"), F.lit(part).alias("part"), found.alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of names (``left_name``, ``right_name``) within two edits.

    Both sides have distinct names in a column ``name``.  A name has some
    hundred forms, which Spark's size estimates leave out, so the join is told
    to sort both sides instead of sending one to every task."""
    def pairs(keys_left: Column, keys_right: Column, longer_than: int, up_to: int) -> DataFrame:
        fits = F.length("name").between(longer_than, up_to)
        a = left.where(fits).select(F.col("name").alias("left_name"), F.explode(keys_left).alias("key"))
        b = right.where(fits).select(F.col("name").alias("right_name"), F.explode(keys_right).alias("key"))
        return a.hint("merge").join(b, "key").drop("key")

    forms = F.transform(shared_forms(), lambda form: F.xxhash64(form))
    near = pairs(forms, forms, 1, SHORT_NAME).union(
        pairs(_long_keys("name", True), _long_keys("name", False), SHORT_NAME + 1 - EDITS, 2 ** 31 - 1))
    edits = F.levenshtein("left_name", "right_name", EDITS)
    return near.distinct().withColumn("edits", edits).where("edits >= 0")


def possible_duplicate_subscribers(acquired: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Pairs of an acquired and a known customer who are probably one person:
    names within two edits, ages within a year, and the same province unless
    one is missing.

    Names are compared once each, however many people share them.  People
    then meet by name, age and province together, where an unknown province
    meets all.
    """
    def people(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, plain_name("name").alias("name"), "age", "province").where("name is not null and age is not null")

    mine, theirs = people(subscribers, "customer_id"), people(acquired, "acquired_id")
    alike = similar_names(theirs.select("name").distinct(), mine.select("name").distinct())
    place, unknown, anywhere = F.concat(F.lit("="), "province"), F.lit("unknown"), F.lit("anywhere")
    known = F.col("province").isNotNull()
    left = (theirs.withColumnRenamed("name", "left_name").join(alike, "left_name").select(
        "acquired_id", "edits", F.col("right_name").alias("name"), F.explode(F.sequence(F.col("age") - 1, F.col("age") + 1)).alias("age"),
        F.when(known, F.array(place, unknown)).otherwise(F.array(anywhere)).alias("places"))
        .withColumn("place", F.explode("places")))
    right = mine.select("customer_id", "name", "age", F.explode(F.array(F.coalesce(place, unknown), anywhere)).alias("place"))
    return left.join(right, ["name", "age", "place"]).select("acquired_id", "customer_id", "edits")


POSSIBLE_DUPLICATE_SUBSCRIBERS_SQL = """
WITH a AS (SELECT *, trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS n FROM acquired_subscribers),
s AS (SELECT *, trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS n FROM subscribers)
SELECT acquired_id, customer_id, CAST(levenshtein(a.n, s.n) AS INTEGER) AS edits
FROM a JOIN s ON abs(a.age - s.age) <= 1 AND coalesce(a.province = s.province, true) AND a.n <> '' AND s.n <> ''
WHERE levenshtein(a.n, s.n) <= 2
"""
