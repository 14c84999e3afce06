"""What changed in the marts between two refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

KINDS = ("added", "removed", "changed", "unchanged")


def _differ(name: str, is_double: bool) -> Column:
    a, b = F.col(f"earlier.{name}"), F.col(f"later.{name}")
    if not is_double:
        return ~a.eqNullSafe(b)
    near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
    return ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))


def values_differ(table: DataFrame, values: list[str]) -> Column:
    """Whether the structs ``earlier`` and ``later`` differ in one of the columns ``values`` of ``table``."""
    doubles = {f.name for f in table.schema if isinstance(f.dataType, DoubleType)}
    differs = F.lit(False)
    for name in values:
        differs = differs | _differ(name, name in doubles)
    return differs


def compare_rows(earlier: DataFrame, later: DataFrame, key: list[str]) -> DataFrame:
    """One row per key of either table: the key, ``earlier`` and ``later`` values, and the ``kind`` of change.

    ``key`` is unique in each table, and null matches null. Doubles are equal within a
    billionth, since sums may be added up in another order.
    """
    values = [c for c in later.columns if c not in key]
    side = lambda df, is_later: df.select(*key, F.struct(*values).alias("row"), F.lit(is_later).alias("is_later"))
    matched = side(earlier, False).union(side(later, True)).groupBy(*key).agg(
        F.max(F.when(~F.col("is_later"), F.col("row"))).alias("earlier"),
        F.max(F.when(F.col("is_later"), F.col("row"))).alias("later"))
    differs = values_differ(later, values)
    return matched.withColumn("kind", F.when(F.col("earlier").isNull(), "added").when(F.col("later").isNull(), "removed")
                              .when(differs, "changed").otherwise("unchanged"))


def report_changes(spark: SparkSession, marts: dict[str, tuple[DataFrame, DataFrame, list[str]]],
                   changes_dir: str) -> DataFrame:
    """Rows added, removed, changed and unchanged per mart, given as (earlier, later, key).

    Each row that is not the same in both goes to the table ``changes_dir/<mart>``.
    """
    counts = []
    for mart, (earlier, later, key) in marts.items():
        seen = Observation()
        rows = compare_rows(earlier, later, key).observe(
            seen, *(F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS))
        rows.where("kind <> 'unchanged'").write.parquet(f"{changes_dir}/{mart}")
        counts.append((mart, *(seen.get[kind] for kind in KINDS)))
    return spark.createDataFrame(counts, "mart string, " + ", ".join(f"{kind} bigint" for kind in KINDS))
