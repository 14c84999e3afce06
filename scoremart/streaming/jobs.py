"""Streaming versions of the submission reports.

Submissions arrive as files in arrival order. Each job keeps its progress
and state in a checkpoint folder and can be stopped and restarted at any
time: sinks are either Spark's exactly-once file sink or the keyed result
log of ``common``, whose per-batch folders are replaced on re-execution.
State is kept without a watermark where the report must absorb rows that
arrive arbitrarily late; its size is bounded by the number of keys
(students, or assessment-hours), not by the number of rows, except for
de-duplication, which must remember every distinct row it has passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.functions.scores import is_passing, is_positive, percentage
from scoremart.functions.time import delay_hours, delay_micros, hour_start
from scoremart.operators.marts import (
    ENROLMENT_KEY, PRESENTATION, enrolled_students, enrolment_key_copies,
)
from scoremart.operators.quality import SUBMISSION_COLUMNS
from scoremart.streaming.common import (
    consume_batch, current, latest_by_key, run_available, sum_by_key, write_batch,
)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write a static side once per run so micro-batches do not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


SUBMISSION_SCHEMA = ("id_assessment bigint, id_student bigint, submitted_at timestamp, "
                     "carried_over boolean, score double, loaded_at timestamp")


def late_alerts(stream: DataFrame, sink_dir: str, checkpoint: str,
                threshold_hours: float = 24.0) -> DataFrame:
    """Append every submission that arrived more than a day after it was made, exactly once."""
    late = (stream.where(delay_micros("submitted_at", "loaded_at")
                         > F.lit(int(threshold_hours * 3_600_000_000)))
            .select("id_assessment", "id_student", "submitted_at", "loaded_at",
                    delay_hours("submitted_at", "loaded_at").alias("delay_hours")))
    run_available(late.writeStream.format("parquet").option("path", sink_dir), checkpoint)
    return stream.sparkSession.read.parquet(sink_dir)


def dedupe(stream: DataFrame, sink_dir: str, checkpoint: str) -> DataFrame:
    """Pass each distinct submission row on once, however late its copies arrive."""
    first_seen = stream.select(*SUBMISSION_COLUMNS).dropDuplicates()
    run_available(first_seen.writeStream.format("parquet").option("path", sink_dir), checkpoint)
    return stream.sparkSession.read.parquet(sink_dir)


MEAN_STATE = "id_student bigint, code_module string, code_presentation string, " \
             "mean_score double, num_assessments bigint"


def mean_scores(stream: DataFrame, enrolments: DataFrame, log_dir: str,
                checkpoint: str) -> DataFrame:
    """Mean scores per enrolment key, kept current as submissions stream in.

    The stream keeps running totals per student; each micro-batch joins the
    students it changed to the static enrolment keys and logs their rows.
    """
    totals = (stream.where(F.col("id_student").isNotNull() & is_positive("score"))
              .groupBy("id_student")
              .agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n_scores"),
                   F.count("id_assessment").alias("n_with_assessment")))
    keys = _materialise(enrolment_key_copies(enrolments), f"{log_dir}_keys")

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = consume_batch(changed, f"{log_dir}_totals/batch_id={batch_id}")
        rows = keys.join(changed, "id_student").select(
            *ENROLMENT_KEY, (F.col("score_sum") / F.col("n_scores")).alias("mean_score"),
            (F.col("n_with_assessment") * F.col("copies")).alias("num_assessments"))
        write_batch(rows, log_dir, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return current(stream.sparkSession, log_dir, MEAN_STATE,
                   lambda log: latest_by_key(log, ENROLMENT_KEY,
                                             ["mean_score", "num_assessments"]))


def pass_rates(stream: DataFrame, enrolments: DataFrame, log_dir: str, checkpoint: str,
               pass_mark: float = 40.0, min_students: int = 6) -> DataFrame:
    """Pass rates kept current: each newly passing student adds to their presentations."""
    newly_passing = (stream.where(F.col("id_student").isNotNull() & is_positive("score")
                                  & is_passing("score", pass_mark))
                     .select("id_student").dropDuplicates())
    enrolled = _materialise(enrolled_students(enrolments), f"{log_dir}_enrolled")

    def publish(new_students: DataFrame, batch_id: int) -> None:
        new_students = consume_batch(new_students, f"{log_dir}_students/batch_id={batch_id}")
        added = (enrolled.join(new_students, "id_student")
                 .groupBy(*PRESENTATION).agg(F.count(F.lit(1)).alias("added")))
        write_batch(added, log_dir, batch_id)

    run_available(newly_passing.writeStream.outputMode("append").foreachBatch(publish),
                  checkpoint)
    added = current(stream.sparkSession, log_dir,
                    "code_module string, code_presentation string, added long",
                    lambda log: sum_by_key(log, PRESENTATION, ["added"])
                    ).withColumnRenamed("added", "passed")
    totals = (enrolled.groupBy(*PRESENTATION).agg(F.count(F.lit(1)).alias("total_students"))
              .where(F.col("total_students") >= min_students))
    joined = totals.join(added, [totals[c].eqNullSafe(added[c]) for c in PRESENTATION], "left")
    passed = F.coalesce(added["passed"], F.lit(0)).cast("long")
    return joined.select(totals["code_module"], totals["code_presentation"], "total_students",
                         passed.alias("passed_students"),
                         percentage(passed, F.col("total_students")).alias("pass_rate"))


def first_pass(stream: DataFrame, log_dir: str, checkpoint: str,
               pass_mark: float = 40.0) -> DataFrame:
    """Per student, the earliest passing submission time and its assessment.

    A late row with an earlier time replaces the earlier answer.
    """
    aid = F.col("id_assessment")
    order = F.struct(F.col("submitted_at").alias("t"),
                     aid.isNull().alias("no_id"), aid.alias("id_assessment"))
    firsts = (stream.where(F.col("id_student").isNotNull() & is_passing("score", pass_mark))
              .groupBy("id_student").agg(F.min(order).alias("first")))

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.select("id_student", F.col("first.t").alias("first_pass_at"),
                                   F.col("first.id_assessment").alias("id_assessment")),
                    log_dir, batch_id)

    run_available(firsts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return current(stream.sparkSession, log_dir,
                   "id_student bigint, first_pass_at timestamp, id_assessment bigint",
                   lambda log: latest_by_key(log, ["id_student"],
                                             ["first_pass_at", "id_assessment"]))


def hourly_activity(stream: DataFrame, log_dir: str, checkpoint: str) -> DataFrame:
    """Rows and distinct students per assessment and event-time hour, late rows included.

    Two stateful streams share the source: one counts rows per window, the
    other passes each (window, student) pair on once, to count students.
    """
    spark = stream.sparkSession
    windowed = stream.withColumn("window_start", hour_start("submitted_at"))
    counts = windowed.groupBy("id_assessment", "window_start").agg(
        F.count(F.lit(1)).alias("submissions"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(
        lambda df, i: write_batch(df, f"{log_dir}/rows", i)), f"{checkpoint}/rows")
    pairs = (windowed.where(F.col("id_student").isNotNull())
             .select("id_assessment", "window_start", "id_student").dropDuplicates())

    def publish_students(new_pairs: DataFrame, batch_id: int) -> None:
        write_batch(new_pairs.groupBy("id_assessment", "window_start")
                    .agg(F.count(F.lit(1)).alias("students")), f"{log_dir}/students", batch_id)

    run_available(pairs.writeStream.outputMode("append").foreachBatch(publish_students),
                  f"{checkpoint}/students")
    keys = ["id_assessment", "window_start"]
    rows = current(spark, f"{log_dir}/rows",
                   "id_assessment bigint, window_start timestamp, submissions long",
                   lambda log: latest_by_key(log, keys, ["submissions"]))
    students = current(spark, f"{log_dir}/students",
                       "id_assessment bigint, window_start timestamp, students long",
                       lambda log: sum_by_key(log, keys, ["students"]))
    joined = rows.join(students, [rows[k].eqNullSafe(students[k]) for k in keys], "left")
    return joined.select(rows["id_assessment"], rows["window_start"], "submissions",
                         F.coalesce(students["students"], F.lit(0)).cast("long")
                         .alias("students"))


def hourly_activity_watermarked(stream: DataFrame, sink_dir: str, checkpoint: str,
                                delay: str = "7 days") -> DataFrame:
    """Hourly rows per assessment with an event-time watermark, emitted once per closed hour.

    Rows arriving after their hour's window has closed (event time older
    than the watermark) are dropped; state for closed hours is released.
    """
    counts = (stream.withWatermark("submitted_at", delay)
              .groupBy(F.window("submitted_at", "1 hour"), "id_assessment")
              .agg(F.count(F.lit(1)).alias("submissions"),
                   F.approx_count_distinct("id_student").alias("approx_students"))
              .select("id_assessment", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "submissions",
                      "approx_students"))
    run_available(counts.writeStream.outputMode("append").format("parquet")
                  .option("path", sink_dir), checkpoint)
    return stream.sparkSession.read.parquet(sink_dir)


# Plain SQL statements of the final results, for cross-checks.
LATE_ALERTS_SQL = """
SELECT id_assessment, id_student, submitted_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(submitted_at)) / 3600000000.0 AS delay_hours
FROM student_assessment
WHERE epoch_us(loaded_at) - epoch_us(submitted_at) > 86400000000
"""

FIRST_PASS_SQL = """
WITH p AS (SELECT id_student, min(submitted_at) AS first_pass_at FROM student_assessment
           WHERE id_student IS NOT NULL AND score >= 40 GROUP BY id_student)
SELECT p.id_student, p.first_pass_at, min(s.id_assessment) AS id_assessment
FROM p JOIN student_assessment s
  ON s.id_student = p.id_student AND s.submitted_at = p.first_pass_at AND s.score >= 40
GROUP BY p.id_student, p.first_pass_at
"""

HOURLY_ACTIVITY_SQL = """
SELECT id_assessment,
       timezone('UTC', date_trunc('hour', timezone('UTC', submitted_at))) AS window_start,
       count(*) AS submissions, count(DISTINCT id_student) AS students
FROM student_assessment GROUP BY ALL
"""
