"""Whether groups of students do as well as their choice of modules would lead one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.operators.cohorts import LATEST_ENROLMENTS_SQL
from scoremart.operators.marts import PRESENTATION

SUCCESSES = ("Pass", "Distinction")
RESULTS = (*SUCCESSES, "Fail", "Withdrawn")
CHARACTERISTICS = ("age_band", "region_name")


def attainment_gaps(latest: DataFrame) -> DataFrame:
    """Per age band and per region: enrolments, their success share and the share to expect.

    ``latest`` has one row per student and presentation; those without a final result are left
    out. The expected share is the mean success share of the presentations that the group is
    enrolled on, so a group that does as well as its classmates has equal shares. Null is a
    group of its own.
    """
    # Everything after this aggregate works on one row per presentation, age band and region.
    groups = (latest.where(F.col("final_result").isin(*RESULTS)).groupBy(*PRESENTATION, *CHARACTERISTICS)
              .agg(F.count("*").alias("n"), F.count_if(F.col("final_result").isin(*SUCCESSES)).alias("successes")))
    everyone = Window.partitionBy(*PRESENTATION)
    groups = groups.withColumn("share", F.sum("successes").over(everyone) / F.sum("n").over(everyone))
    values = F.array(*(F.struct(F.lit(c).alias("characteristic"), F.col(c).alias("value")) for c in CHARACTERISTICS))
    return (groups.select(F.inline(values), "n", "successes", "share").groupBy("characteristic", "value")
            .agg(F.sum("n").alias("enrolments"), (F.sum("successes") / F.sum("n")).alias("success_share"),
                 (F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("expected_share")))


ATTAINMENT_GAPS_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1.0 ELSE 0.0 END AS success
        FROM ({LATEST_ENROLMENTS_SQL}) WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')),
    compared AS (
        SELECT *, AVG(success) OVER (PARTITION BY code_module, code_presentation) AS expected FROM judged)
    SELECT 'age_band' AS characteristic, age_band AS value, COUNT(*) AS enrolments,
           AVG(success) AS success_share, AVG(expected) AS expected_share
    FROM compared GROUP BY age_band
    UNION ALL
    SELECT 'region_name', region_name, COUNT(*), AVG(success), AVG(expected) FROM compared GROUP BY region_name
"""
