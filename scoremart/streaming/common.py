"""Stream sources, sinks and the keyed result log shared by the streaming jobs.

Results that change per key (running aggregates) are published as an
append-only *result log*: every micro-batch writes its updated rows to its
own ``batch_id=<n>`` folder, replacing any output of an earlier attempt at
the same batch, and the current table is the newest row per key (or the sum
per key, for logs of increments). Writes are proportional to the changes,
not to the table, and a re-executed batch cannot double-count.

A log is compacted from time to time: its current table is written as a
snapshot under ``_compacted/upto=<n>`` and committed with a marker file;
readers then take the newest committed snapshot and only the batches after
it, so reading stays proportional to the table rather than to the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoremart.sources import fs


def table_stream(spark: SparkSession, path: str, schema, max_batch_bytes: int = 64 << 30) -> DataFrame:
    """A stream over a Parquet table: a folder of files, or a single file.

    New files dropped into the folder are picked up as they arrive. A
    micro-batch takes files up to ``max_batch_bytes`` in total and always at
    least one, so many small files need few batches and a backlog of large
    ones is worked off in portions that suit the cluster.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_batch_bytes)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress and state live in ``checkpoint``; running again resumes there.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")


def consume_batch(df: DataFrame, path: str) -> DataFrame:
    """Write a micro-batch's rows in full and return them as read back.

    Stateful streams must evaluate every partition of each batch so that all
    state stores commit; joining the batch straight to a static table lets
    the optimizer skip it (for example when the static side is empty).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _batch_ids(spark: SparkSession, log_dir: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.list_names(spark, log_dir)
                  if n.startswith("batch_id="))


def _compacted_upto(spark: SparkSession, log_dir: str) -> int | None:
    """Batch id covered by the newest committed snapshot, or None."""
    folder = f"{log_dir}/_compacted"
    done = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, folder)
            if n.startswith("upto=") and fs.read_text(spark, f"{folder}/{n}/{COMMIT_MARKER}")]
    return max(done) if done else None


COMMIT_MARKER = "_COMMITTED"


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """Rows of a result log with their ``batch_id``: the newest snapshot and later batches."""
    empty = spark.createDataFrame([], f"{schema}, batch_id long")
    upto = _compacted_upto(spark, log_dir)
    later = [b for b in _batch_ids(spark, log_dir) if upto is None or b > upto]
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{log_dir}/_compacted/upto={upto}"))
    if later:
        parts.append(spark.read.option("basePath", log_dir)
                     .parquet(*[f"{log_dir}/batch_id={b}" for b in later]))
    out = empty
    for part in parts:
        out = out.unionByName(part.withColumn("batch_id", F.col("batch_id").cast("long")))
    return out


def compact_log(spark: SparkSession, log_dir: str, schema: str, reduce,
                min_batches: int = 50) -> bool:
    """Write the log's current table as a committed snapshot once ``min_batches`` batches
    have accumulated after the previous one; return whether it compacted.

    ``reduce`` maps the log (with ``batch_id``) to its current table. Snapshot
    rows carry the newest batch id, so later batches still supersede them.
    """
    upto = _compacted_upto(spark, log_dir)
    later = [b for b in _batch_ids(spark, log_dir) if upto is None or b > upto]
    if len(later) < min_batches:
        return False
    newest = later[-1]
    target = f"{log_dir}/_compacted/upto={newest}"
    (reduce(read_log(spark, log_dir, schema)).withColumn("batch_id", F.lit(newest).cast("long"))
     .write.mode("overwrite").parquet(target))
    fs.touch(spark, f"{target}/{COMMIT_MARKER}", str(newest))
    return True


def latest_by_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row per key (NULL keys form their own groups)."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return (log.groupBy(*keys).agg(latest.alias("v"))
            .select(*keys, *[F.col(f"v.{v}").alias(v) for v in values]))


def sum_by_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The sum of each value per key, for logs of increments."""
    return log.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def current(spark: SparkSession, log_dir: str, schema: str, reduce,
            min_batches: int = 50) -> DataFrame:
    """Compact the log if it has grown, then return its current table."""
    compact_log(spark, log_dir, schema, reduce, min_batches)
    return reduce(read_log(spark, log_dir, schema))
