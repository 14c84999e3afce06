"""Ordered computations inside groups that may be very large.

A plain window over a group sends the whole group to one task, so one hot
key (a student or presentation holding a large share of all rows) stalls
the stage. Here every group is split into buckets of the ordering value:
small totals per bucket become prefixes through a window over the totals
table, and a local window finishes each bucket. Rows carry one struct key
(group columns and bucket): the join to the prefixes and the window inside
a bucket both partition on it, so the rows are shuffled once. Struct
equality treats NULL fields as equal, so NULL group values form their own
groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keyed(df: DataFrame, group: list[str], bucket: Column) -> DataFrame:
    return (df.withColumn("_bucket", bucket)
            .withColumn("_k", F.struct(*[F.col(g) for g in group], F.col("_bucket"))))


def _group_of_key(group: list[str]) -> list[Column]:
    return [F.col(f"_k.{g}") for g in group]


def running_sum_count(df: DataFrame, group: list[str], order: str, value: str,
                      bucket: Column) -> DataFrame:
    """Add ``running_count`` and ``running_sum`` of ``value`` over rows of the same group
    whose ``order`` is at or before the row's (ties included).

    ``bucket`` must be a non-decreasing function of ``order`` (for example
    the UTC hour of a timestamp) so that every earlier bucket holds only
    earlier rows.
    """
    tagged = _keyed(df, group, bucket)
    totals = tagged.groupBy("_k").agg(F.count(F.lit(1)).alias("_b_count"),
                                      F.sum(value).alias("_b_sum"))
    before = (Window.partitionBy(*_group_of_key(group)).orderBy(F.col("_k._bucket"))
              .rowsBetween(Window.unboundedPreceding, -1))
    prefixes = totals.select(
        "_k", F.coalesce(F.sum("_b_count").over(before), F.lit(0)).alias("_p_count"),
        F.coalesce(F.sum("_b_sum").over(before), F.lit(0.0)).alias("_p_sum"))
    within = (Window.partitionBy("_k").orderBy(order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.join(prefixes, "_k")
            .withColumn("running_count", F.col("_p_count") + F.count(F.lit(1)).over(within))
            .withColumn("running_sum", F.col("_p_sum") + F.sum(value).over(within))
            .drop("_k", "_bucket", "_p_count", "_p_sum"))


def rank_desc(df: DataFrame, group: list[str], value: str, bucket: Column) -> DataFrame:
    """Add ``rank`` (1 + rows of the group with a strictly greater ``value``) and
    ``group_rows`` (rows in the group), for few, large groups.

    Ranks are computed on the distinct values, not on the rows: rows are
    counted per (group, value); prefixes of higher buckets and of higher
    values within a bucket come from windows over those counts; the rank of
    each distinct value is joined back to its rows on one struct key. Equal
    values need no ordering, so a group whose rows share one value stays
    cheap, and a hot (group, value) key on the final join is split by
    adaptive skew handling. ``bucket`` must be a non-decreasing function of
    ``value``, written over the column name ``value``.
    """
    key = F.struct(*[F.col(g) for g in group], F.col(value))
    counts = (df.groupBy(key.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_v", "_n", *[F.col(f"_v.{g}").alias(g) for g in group],
                      F.col(f"_v.{value}").alias(value)))
    counts = counts.withColumn("_bucket", bucket)
    groups = [F.col(g) for g in group]
    in_bucket = (Window.partitionBy(*groups, "_bucket").orderBy(F.col(value).desc())
                 .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_p_value", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
    buckets = counts.groupBy(*groups, "_bucket").agg(F.sum("_n").alias("_b_n"))
    higher = (Window.partitionBy(*groups).orderBy(F.col("_bucket").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        F.struct(*groups, F.col("_bucket")).alias("_gb"),
        F.coalesce(F.sum("_b_n").over(higher), F.lit(0)).alias("_p_bucket"),
        F.sum("_b_n").over(Window.partitionBy(*groups)).alias("group_rows"))
    ranks = (counts.withColumn("_gb", F.struct(*groups, F.col("_bucket")))
             .join(buckets, "_gb")
             .select("_v", (F.lit(1) + F.col("_p_bucket") + F.col("_p_value")).cast("int")
                     .alias("rank"), "group_rows"))
    return df.withColumn("_v", key).join(ranks, "_v").drop("_v")
