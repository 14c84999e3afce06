"""Streaming jobs over files that arrive in several drops, with a restart between.

The submission table is cut into arrival-ordered files; the first drops
are processed, the job stops, the rest arrive and the job restarts from its
checkpoint. The final results must equal the batch reports.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoremart import tables
from scoremart.operators import quality
from scoremart.sources.warehouse import ParquetWarehouse
from scoremart.streaming import archives as stream_archives
from scoremart.streaming import common, jobs
from tests.helpers import same_bag

SCHEMA = jobs.SUBMISSION_SCHEMA


@pytest.fixture(scope="module")
def drops(spark, data_root, tmp_path_factory):
    """The odd submission table cut into 4 arrival-ordered files, plus late copies."""
    subs = tables.submissions(spark, f"{data_root}/odd")
    base = str(tmp_path_factory.mktemp("drops"))
    ordered = subs.withColumn("part", F.ntile(4).over(Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, 5):
        p = f"{base}/part{i}"
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(p)
        paths.append(p)
    # A copy of early rows arriving again in the last drop.
    late = f"{base}/late"
    ordered.where(F.col("part") == 1).drop("part").limit(50).coalesce(1).write.parquet(late)
    return subs, paths, late


def _inbox(spark, files, inbox):
    for f in files:
        spark.read.parquet(f).coalesce(1).write.mode("append").parquet(inbox)


def _run_twice(spark, drops, workdir, run):
    subs, paths, late = drops
    inbox = f"{workdir}/inbox"
    _inbox(spark, paths[:2], inbox)
    run(common.table_stream(spark, inbox, SCHEMA))
    _inbox(spark, paths[2:] + [late], inbox)
    return run(common.table_stream(spark, inbox, SCHEMA))


def _all_rows(spark, drops):
    subs, _, late = drops
    return subs.unionByName(spark.read.parquet(late))


def test_stream_dedupe(spark, drops, workdir):
    out = _run_twice(spark, drops, workdir, lambda s: jobs.dedupe(
        s, f"{workdir}/sink", f"{workdir}/ck"))
    same_bag(out.collect(), quality.distinct_rows(_all_rows(spark, drops)).collect())


def test_stream_late_alerts_once(spark, drops, workdir):
    out = _run_twice(spark, drops, workdir, lambda s: jobs.late_alerts(
        s, f"{workdir}/sink", f"{workdir}/ck"))
    rows = _all_rows(spark, drops)
    expected = rows.where(F.unix_micros("loaded_at") - F.unix_micros("submitted_at")
                          > 86_400_000_000)
    assert out.count() == expected.count()


def test_stream_first_pass(spark, drops, workdir):
    out = _run_twice(spark, drops, workdir, lambda s: jobs.first_pass(
        s, f"{workdir}/log", f"{workdir}/ck"))
    rows = _all_rows(spark, drops).where(F.col("id_student").isNotNull()
                                         & (F.col("score") >= 40))
    firsts = rows.groupBy("id_student").agg(F.min("submitted_at").alias("first_pass_at"))
    expected = (rows.join(firsts, "id_student")
                .where(F.col("submitted_at") == F.col("first_pass_at"))
                .groupBy("id_student", "first_pass_at")
                .agg(F.min("id_assessment").alias("id_assessment")))
    same_bag(out.collect(), expected.collect())


def test_stream_hourly_activity(spark, drops, workdir):
    out = _run_twice(spark, drops, workdir, lambda s: jobs.hourly_activity(
        s, f"{workdir}/log", f"{workdir}/ck"))
    rows = _all_rows(spark, drops).withColumn(
        "window_start", F.date_trunc("hour", "submitted_at"))
    expected = rows.groupBy("id_assessment", "window_start").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("id_student").alias("students"))
    same_bag(out.collect(), expected.collect())


def test_stream_watermark_drops_only_closed_windows(spark, drops, workdir):
    out = _run_twice(spark, drops, workdir, lambda s: jobs.hourly_activity_watermarked(
        s, f"{workdir}/sink", f"{workdir}/ck"))
    total = _all_rows(spark, drops).count()
    emitted = out.agg(F.sum("submissions")).first()[0] or 0
    assert 0 < emitted <= total
    assert out.groupBy("id_assessment", "window_start").count().where("count > 1").count() == 0


def test_stream_archive_landing(spark, data_root, workdir):
    from scoremart.sources.archives import land_archives
    bundles = tables.bundles(spark, f"{data_root}/odd")
    expected = land_archives(bundles, f"{workdir}/batch_landing").collect()
    inbox = f"{workdir}/bundles"
    ids = [r.bundle_id for r in bundles.select("bundle_id").orderBy("received_at").collect()]
    wh = ParquetWarehouse(spark, f"{workdir}/wh")
    schema = bundles.schema
    for part in (ids[:1], ids[1:]):
        bundles.where(F.col("bundle_id").isin(part)).coalesce(1).write.mode("append").parquet(
            inbox)
        out = stream_archives.land_stream(common.table_stream(spark, inbox, schema),
                                          f"{workdir}/landing", wh, f"{workdir}/ck")
    same_bag(out.collect(), expected)
    for row in expected:
        with open(f"{workdir}/landing/{row.file_name}", "rb") as a, \
                open(f"{workdir}/batch_landing/{row.file_name}", "rb") as b:
            assert a.read() == b.read()


def test_result_log_compaction(spark, workdir):
    log_dir = f"{workdir}/log"
    schema = "k string, v long"
    # Made-up per-batch updates, including a NULL key.
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [(None, 4)], [("b", 5), (None, 6)],
               [("c", 7)]]

    def latest(log):
        return common.latest_by_key(log, ["k"], ["v"])

    def total(log):
        return common.sum_by_key(log, ["k"], ["v"])

    for i, rows in enumerate(batches):
        common.write_batch(spark.createDataFrame(rows, schema), log_dir, i)
        if i == 2:
            assert common.compact_log(spark, log_dir, schema, latest, min_batches=2)
            assert not common.compact_log(spark, log_dir, schema, latest, min_batches=2)
    same_bag(common.current(spark, log_dir, schema, latest, min_batches=100).collect(),
             [("a", 3), ("b", 5), (None, 6), ("c", 7)])
    sums_dir = f"{workdir}/sums"
    for i, rows in enumerate(batches):
        common.write_batch(spark.createDataFrame(rows, schema), sums_dir, i)
    common.compact_log(spark, sums_dir, schema, total, min_batches=3)
    common.write_batch(spark.createDataFrame([("a", 10)], schema), sums_dir, 5)
    same_bag(common.current(spark, sums_dir, schema, total, min_batches=2).collect(),
             [("a", 14), ("b", 7), (None, 10), ("c", 7)])
