"""Full refresh of the three marts, from tables or from export archives.

Each mart is computed, exported as a CSV hand-off, converted to its table
layout and swapped into the warehouse atomically. Tables are replaced one
by one: a failed load leaves that table's earlier rows and does not roll
back the others. The run ends with a row-count audit of the three tables.

Mean scores and pass rates both start from one row of totals per student,
which a run works out once, so submissions are scanned twice for three marts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.operators.marts import difficulty_ratings, mean_scores_of, pass_rates_of, positive_score_totals
from scoremart.plans.loads import load_through_handoff
from scoremart.schemas import ASSESSMENT_DIFFICULTY, MARTS, MEAN_SCORES, PASS_RATES
from scoremart.sources import fs
from scoremart.sources.archives import land_archives, parse_score
from scoremart.sources.csv_handoff import read_csv_by_header


def mart_results(submissions: DataFrame, totals: DataFrame, enrolments: DataFrame) -> dict[str, DataFrame]:
    """The three mart results, keyed by target table name; ``totals`` holds the students' score totals."""
    return {
        MEAN_SCORES.table: mean_scores_of(totals, enrolments),
        PASS_RATES.table: pass_rates_of(totals, enrolments),
        ASSESSMENT_DIFFICULTY.table: difficulty_ratings(submissions),
    }


def load_mart(spark: SparkSession, name: str, result: DataFrame, warehouse,
              handoff_root: str) -> DataFrame:
    spec = {m.table: m for m in MARTS}[name]
    return load_through_handoff(spark, result, spec, warehouse, f"{handoff_root}/{name}")


def refresh_marts(spark: SparkSession, submissions: DataFrame, enrolments: DataFrame,
                  warehouse, handoff_root: str) -> DataFrame:
    """Recompute and replace the three marts; return their row counts.

    The three loads are independent and are submitted from separate driver
    threads, so their jobs share the cluster. Each table is switched on its
    own; if a load fails the others still finish, and the first error is
    raised afterwards.
    """
    totals = positive_score_totals(submissions).persist()
    results = mart_results(submissions, totals, enrolments)
    try:
        with ThreadPoolExecutor(max_workers=len(results)) as pool:
            load = lambda name: pool.submit(load_mart, spark, name, results[name], warehouse, handoff_root)
            futures = [load(ASSESSMENT_DIFFICULTY.table)]
            totals.count()  # worked out before two loads ask for it at the same time
            futures += [load(MEAN_SCORES.table), load(PASS_RATES.table)]
    finally:
        totals.unpersist()
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return warehouse.row_counts([m.table for m in MARTS])


def restartable_refresh(spark: SparkSession, submissions: DataFrame, enrolments: DataFrame,
                        warehouse, handoff_root: str, run_dir: str,
                        stop_after: int | None = None) -> DataFrame | None:
    """A refresh that records each finished step under ``run_dir`` and resumes after a stop.

    Steps are the three loads in a fixed order. A step's marker is written
    only after its table switch, so a stop anywhere either leaves the step
    unrecorded (it is redone; its switch is atomic and repeatable) or
    recorded (it is skipped). ``stop_after`` ends the run after that many
    steps of this call, as a controlled stop; the next call resumes.
    Returns the audit once every step is done, else None.
    """
    done_now = 0
    totals = positive_score_totals(submissions).persist()
    try:
        for name, result in mart_results(submissions, totals, enrolments).items():
            marker = f"{run_dir}/{name}.done"
            if fs.read_text(spark, marker):
                continue
            if stop_after is not None and done_now >= stop_after:
                return None
            load_mart(spark, name, result, warehouse, handoff_root)
            fs.touch(spark, marker, name)
            done_now += 1
    finally:
        totals.unpersist()
    return warehouse.row_counts([m.table for m in MARTS])


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed CSV file read by header, every column as text."""
    return read_csv_by_header(spark, path)


def _check_landed(spark: SparkSession, landing_dir: str, manifest: DataFrame) -> None:
    """Fail if a file that the manifest names, and the marts need, is not in the landing folder."""
    needed = manifest.where(F.col("file_name").isin("studentInfo.csv", "studentAssessment.csv"))
    for row in needed.select("file_name").collect():
        if not fs.exists(spark, f"{landing_dir}/{row.file_name}"):
            raise FileNotFoundError(f"{landing_dir}/{row.file_name} was landed but cannot be found")


def _landed(spark: SparkSession, landing_dir: str, file_name: str, columns) -> DataFrame:
    """A landed file read by header; no rows (with the needed columns) if none was landed."""
    path = f"{landing_dir}/{file_name}"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    return read_landed_csv(spark, path)


def _text(df: DataFrame, name: str) -> F.Column:
    if name not in df.columns:
        return F.lit(None).cast("string")
    c = F.col(f"`{name}`")
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def landed_enrolments(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = _landed(spark, landing_dir, "studentInfo.csv",
                 ["id_student", "code_module", "code_presentation"])
    return df.select(_text(df, "id_student").try_cast("bigint").alias("id_student"),
                     _text(df, "code_module").alias("code_module"),
                     _text(df, "code_presentation").alias("code_presentation"))


def landed_submissions(spark: SparkSession, landing_dir: str) -> DataFrame:
    df = _landed(spark, landing_dir, "studentAssessment.csv",
                 ["id_assessment", "id_student", "score"])
    score, _ = parse_score(_text(df, "score"))
    return df.select(_text(df, "id_assessment").try_cast("bigint").alias("id_assessment"),
                     _text(df, "id_student").try_cast("bigint").alias("id_student"),
                     score.alias("score"))


def refresh_marts_from_archives(spark: SparkSession, bundles: DataFrame, landing_dir: str,
                                warehouse, handoff_root: str) -> DataFrame:
    """Land the archives' CSV members, read the landed files, refresh and audit the marts."""
    _check_landed(spark, landing_dir, land_archives(bundles, landing_dir))
    return refresh_marts(spark, landed_submissions(spark, landing_dir),
                         landed_enrolments(spark, landing_dir), warehouse, handoff_root)
