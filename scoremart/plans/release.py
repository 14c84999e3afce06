"""Publish enrolments and their submissions for research, without identities.

Students get pseudonyms that only the holder of a secret can work out, and people in
small groups are generalised or withheld, so that nobody stands out by region and age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.functions.time import utc_date
from scoremart.operators.catalog import attributed, presentation_starts
from scoremart.operators.joins import broadcast_if_small
from scoremart.operators.marts import PRESENTATION

GROUP = [*PRESENTATION, "region_name", "age_band"]
SMALLEST_GROUP = 5


def pseudonym(ident: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of an id in hex. Needs ``secret`` (up to 64 bytes), which appears in the query plan."""
    if not 16 <= len(secret) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    text = ident.cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def _with_size(groups: DataFrame, columns: list[str]) -> DataFrame:
    """``groups`` with ``size``: the people in all rows equal in ``columns``, null being a value."""
    key = F.struct(*columns)  # structs are equal where their nulls are
    sizes = groups.groupBy(key.alias("key")).agg(F.sum("people").alias("size"))
    return groups.withColumn("key", key).join(sizes, "key").drop("key")


def generalise(enrolments: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``enrolments`` without what singles people out: every group left has ``smallest`` rows or more.

    A group is equal in presentation, region and age band. Rows of smaller groups lose
    their region; those whose new group is still too small lose their age band; those
    left in too small a group are withheld. Works on counts per group, then joins them back.
    """
    groups = enrolments.groupBy(F.struct(*GROUP).alias("original")).agg(F.count("*").alias("people"))
    groups = groups.select("original", "people", "original.*")
    for column in ("region_name", "age_band"):
        groups = _with_size(groups, GROUP).withColumn(
            column, F.when(F.col("size") >= smallest, F.col(column))).drop("size")
    released = _with_size(groups, GROUP).where(F.col("size") >= smallest).select(
        "original", F.struct("region_name", "age_band").alias("released"))
    return (enrolments.withColumn("original", F.struct(*GROUP)).join(released, "original")
            .withColumns({c: F.col(f"released.{c}") for c in ("region_name", "age_band")})
            .select(*enrolments.columns))


def publish(spark: SparkSession, latest: DataFrame, submissions: DataFrame, catalog: DataFrame, courses: DataFrame,
            secret: bytes, release_dir: str, private_dir: str) -> DataFrame:
    """Write the tables ``enrolments`` and ``submissions`` to ``release_dir``; return the former.

    ``latest`` has one row per student and presentation. Its released rows are kept with
    their ids in ``private_dir``, which is not for publication. Submissions count for the
    presentation of their assessment and carry days since its start instead of times;
    exact copies are dropped.
    """
    named = generalise(latest.select("id_student", *GROUP, "final_result")).withColumn(
        "pseudonym", pseudonym(F.col("id_student"), secret))
    named.write.parquet(private_dir)
    named = spark.read.parquet(private_dir)
    named.select("pseudonym", *GROUP, "final_result").write.parquet(f"{release_dir}/enrolments")
    day = F.date_diff(utc_date("submitted_at"), F.col("starts_on")).alias("days_since_start")
    (attributed(submissions.distinct(), catalog)
     .join(named.select("id_student", "pseudonym", *PRESENTATION), ["id_student", *PRESENTATION])
     .join(broadcast_if_small(presentation_starts(courses)), PRESENTATION, "left")
     .select("pseudonym", *PRESENTATION, "id_assessment", day, "carried_over", "score")
     .write.parquet(f"{release_dir}/submissions"))
    return spark.read.parquet(f"{release_dir}/enrolments")
