"""How often a refresh reads submissions, and how a stream portions its files."""

from pyspark.sql import functions as F
from scoremart.plans.refresh import refresh_marts
from scoremart.streaming import common


def _counted(rows, seen):
    """``rows``, adding to the accumulator ``seen`` whenever one is read."""
    def read(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    return rows.mapInArrow(read, rows.schema)


def _batches(spark, inbox, workdir, name, **limits):
    sizes = []
    stream = common.table_stream(spark, inbox, "n long", **limits)
    common.run_available(stream.writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count())), f"{workdir}/{name}")
    return sizes


def test_small_files_share_a_batch_and_large_ones_do_not(spark, workdir):
    inbox = f"{workdir}/inbox"
    spark.range(200).select(F.col("id").alias("n")).repartition(20).write.parquet(inbox)
    assert _batches(spark, inbox, workdir, "together") == [200]
    apart = _batches(spark, inbox, workdir, "apart", max_batch_bytes=1)
    assert len(apart) == 20 and sum(apart) == 200
