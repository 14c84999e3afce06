"""Incremental loads and merges keyed by arrival time.

* ``AppendLog``: a curated table that grows by committed batches. Each batch
  is a folder of Parquet files plus a commit marker holding the batch's
  arrival-time high mark, written last. Readers and the next run see only
  committed batches, so a run stopped at any point is simply run again.
* ``merge_mean_scores``: keeps the mean-scores mart current from batches of
  newly arrived submissions by adding per-key running sums.
* ``upsert_latest``: merges enrolment rows into a keyed table where the
  greatest registration wins.
* ``write_date_partitions``: a submission store partitioned by UTC day with
  only the written days replaced.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremart.functions.time import utc_date
from scoremart.operators.cohorts import LATEST_ORDER
from scoremart.operators.marts import (
    ENROLMENT_KEY, enrolment_key_copies, positive_score_totals,
)
from scoremart.operators.quality import ENROLMENT_COLUMNS, SUBMISSION_COLUMNS
from scoremart.sources import fs
from scoremart.sources.warehouse import TableChanged

_BATCH = re.compile(r"^batch-(\d{9})$")
_MARKER = "_COMMITTED"


class AppendLog:
    """An append-only table of committed batches with an arrival-time high mark."""

    def __init__(self, spark: SparkSession, root: str, time_col: str = "loaded_at"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.time_col = time_col

    def _batches(self) -> list[int]:
        return sorted(int(m.group(1)) for m in
                      (_BATCH.match(n) for n in fs.list_names(self.spark, self.root)) if m)

    def _dir(self, n: int) -> str:
        return f"{self.root}/batch-{n:09d}"

    def committed(self) -> list[tuple[int, dict]]:
        out = []
        for n in self._batches():
            text = fs.read_text(self.spark, f"{self._dir(n)}/{_MARKER}")
            if text:  # an empty marker was never finished
                out.append((n, json.loads(text)))
        return out

    def high_mark(self) -> dt.datetime | None:
        """Greatest arrival time over committed batches (None before the first)."""
        marks = [info["high_mark_us"] for _, info in self.committed()
                 if info.get("high_mark_us") is not None]
        if not marks:
            return None
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
            microseconds=max(marks))

    def append_after_mark(self, source: DataFrame, cutoff: dt.datetime) -> int:
        """Append source rows later than the high mark and at or before ``cutoff``.

        Returns the number of rows appended. The batch is all or nothing: its
        marker, with the new high mark, is written only after all its files.
        """
        mark = self.high_mark()
        t = F.col(self.time_col)
        cond = t <= F.lit(cutoff)
        if mark is not None:
            cond = cond & (t > F.lit(mark))
        rows = source.where(cond)
        existing = self._batches()
        n = (existing[-1] + 1) if existing else 1
        target = self._dir(n)
        rows.write.mode("errorifexists").parquet(target)
        written = self.spark.read.parquet(target)
        stats = written.agg(F.count(F.lit(1)).alias("n"),
                            F.max(F.unix_micros(t)).alias("mark")).first()
        info = {"rows": int(stats["n"]), "high_mark_us": stats["mark"],
                "cutoff": cutoff.isoformat()}
        fs.touch(self.spark, f"{target}/{_MARKER}", json.dumps(info))
        return int(stats["n"])

    def read(self, schema) -> DataFrame:
        dirs = [self._dir(n) for n, _ in self.committed()]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*dirs)


def arrival_cutoffs(submissions: DataFrame, pieces: int) -> list[dt.datetime]:
    """``pieces`` arrival-time cut-offs splitting the loaded_at range evenly; the last is the max."""
    lo, hi = submissions.agg(F.min(F.unix_micros("loaded_at")),
                             F.max(F.unix_micros("loaded_at"))).first()
    if lo is None:
        return []
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    step = (hi - lo) / pieces
    cuts = [int(lo + step * (i + 1)) for i in range(pieces - 1)] + [hi]
    return [epoch + dt.timedelta(microseconds=c) for c in cuts]


# Mean scores kept current by merging batches.

STATE_COLUMNS = [*ENROLMENT_KEY, "score_sum", "n_scores", "num_assessments"]
STATE_SCHEMA = ("id_student bigint, code_module string, code_presentation string, "
                "score_sum double, n_scores bigint, num_assessments bigint")


def mean_scores_delta(batch: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per enrolment key, the batch's contribution to the mart's running sums."""
    totals = positive_score_totals(batch)
    keys = enrolment_key_copies(enrolments)
    return keys.join(totals, "id_student").select(
        *ENROLMENT_KEY, "score_sum", "n_scores",
        (F.col("n_with_assessment") * F.col("copies")).alias("num_assessments"))


def merge_mean_scores(state: DataFrame | None, delta: DataFrame) -> DataFrame:
    """New state: untouched keys as they were, touched keys with the delta added."""
    if state is None:
        return delta.select(*STATE_COLUMNS)
    both = state.select(*STATE_COLUMNS).unionByName(delta.select(*STATE_COLUMNS))
    return (both.groupBy(*ENROLMENT_KEY)
            .agg(F.sum("score_sum").alias("score_sum"), F.sum("n_scores").alias("n_scores"),
                 F.sum("num_assessments").alias("num_assessments")))


def mean_scores_from_state(state: DataFrame) -> DataFrame:
    return state.select(*ENROLMENT_KEY,
                        (F.col("score_sum") / F.col("n_scores")).alias("mean_score"),
                        F.col("num_assessments").cast("long").alias("num_assessments"))


def incremental_mean_scores(spark: SparkSession, submissions: DataFrame, enrolments: DataFrame,
                            warehouse, cutoffs: list[dt.datetime],
                            table: str = "mean_scores_state") -> DataFrame:
    """Merge submissions into the stored mart batch by batch of arrival time.

    Each batch takes rows after the merged-through time recorded with the
    current state and at or before its cut-off; the new state and its
    merged-through time are committed together. Only the buckets of students
    in the batch are written. If another writer commits in the meantime, the
    batch starts again from that writer's state.
    """
    waiting = list(cutoffs)
    while waiting:
        version, note = warehouse.current_version(table), warehouse.note(table)
        through = json.loads(note)["through_us"] if note else None
        cut_us = int((waiting[0] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                     / dt.timedelta(microseconds=1))
        if through is not None and cut_us <= through:
            waiting.pop(0)
            continue
        arrived = F.unix_micros("loaded_at")
        cond = arrived <= F.lit(cut_us)
        if through is not None:
            cond = cond & (arrived > F.lit(through))
        delta = mean_scores_delta(submissions.where(cond), enrolments)
        try:
            warehouse.merge(table, delta, ["id_student"], merge_mean_scores,
                            note=json.dumps({"through_us": cut_us}), after=version or 0)
        except TableChanged:
            continue
        waiting.pop(0)
    if not warehouse.exists(table):
        warehouse.ensure_table(table, StructType.fromDDL(STATE_SCHEMA))
    return mean_scores_from_state(warehouse.read(table))


# Enrolment upsert.

def _complete(enrolments: DataFrame) -> DataFrame:
    return enrolments.where(F.col("id_student").isNotNull() & F.col("code_module").isNotNull()
                            & F.col("code_presentation").isNotNull())


def upsert_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the keyed target; a key's row changes only to a greater row."""
    rows = _complete(batch.select(*ENROLMENT_COLUMNS))
    if target is not None:
        rows = target.select(*ENROLMENT_COLUMNS).unionByName(rows)
    order = F.struct(*[F.col(c) for c in LATEST_ORDER])
    return (rows.groupBy(*ENROLMENT_KEY).agg(F.max(order).alias("latest"))
            .select(*ENROLMENT_KEY, *[F.col(f"latest.{c}").alias(c)
                                      for c in ENROLMENT_COLUMNS[3:]]))


def enrolment_upsert(warehouse, batches: list[DataFrame],
                     table: str = "current_enrolments") -> DataFrame:
    """Merge each batch into the keyed table in turn; return the table afterwards.

    Only the buckets of students in the batch are written.
    """
    for batch in batches:
        merged = None
        while merged is None:
            try:
                merged = warehouse.merge(table, _complete(batch), ["id_student"], upsert_latest)
            except TableChanged:  # the order of merges does not matter, so start from the newer table
                continue
    return warehouse.read(table)


# Date-partitioned submission store.

def write_date_partitions(submissions: DataFrame, path: str,
                          partitions: int | None = None) -> None:
    """Write submissions under ``submitted_on=<UTC day>`` folders, replacing only those days.

    Rows are range-partitioned by (day, student) first, so a large day is
    split across tasks while a small day stays in one file.
    """
    spark = submissions.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = submissions.select(*SUBMISSION_COLUMNS, utc_date("submitted_at")
                               .alias("submitted_on"))
    (dated.repartitionByRange(n, "submitted_on", "id_student")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("submitted_on").parquet(path))


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per day partition (none for a store that holds no rows)."""
    if not any(n.startswith("submitted_on=") for n in fs.list_names(spark, path)):
        return spark.createDataFrame([], "submitted_on date, rows long")
    return (spark.read.parquet(path)
            .groupBy(F.col("submitted_on").cast("date").alias("submitted_on"))
            .agg(F.count(F.lit(1)).alias("rows")))


# What these jobs must end with, as plain SQL over the source tables.
PARTITION_ROW_COUNTS_SQL = """
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_on, count(*) AS rows
FROM student_assessment GROUP BY ALL
"""

CURATED_SUBMISSIONS_SQL = "SELECT * FROM student_assessment"
