"""Incremental jobs end where a full recomputation ends, whatever the batching."""

import datetime as dt
import os

from pyspark.sql import functions as F

from scoremart import tables
from scoremart.operators import cohorts
from scoremart.plans import incremental
from scoremart.sources.warehouse import ParquetWarehouse
from tests.helpers import same_bag


def _odd(spark, data_root):
    d = f"{data_root}/odd"
    return tables.submissions(spark, d), tables.enrolments(spark, d)


def test_append_log_resumes_after_stop(spark, data_root, workdir):
    subs, _ = _odd(spark, data_root)
    log = incremental.AppendLog(spark, f"{workdir}/curated")
    cuts = incremental.arrival_cutoffs(subs, 4)
    log.append_after_mark(subs, cuts[0])
    # A run stopped after writing its files but before committing them.
    subs.where(F.col("loaded_at") <= F.lit(cuts[1])).write.parquet(
        f"{workdir}/curated/batch-000000002")
    for cut in cuts[1:]:
        log.append_after_mark(subs, cut)
    log.append_after_mark(subs, cuts[-1])
    same_bag(log.read(subs.schema).collect(), subs.collect())


def test_enrolment_upsert_order_free_and_idempotent(spark, data_root, workdir):
    _, enrs = _odd(spark, data_root)
    expected = cohorts.latest_enrolments(enrs).collect()
    bucket = F.pmod(F.xxhash64(*enrs.columns), F.lit(4))
    batches = [enrs.where(bucket == b) for b in (3, 1, 0, 2)]
    wh = ParquetWarehouse(spark, f"{workdir}/upsert")
    got = incremental.enrolment_upsert(wh, batches + batches[:2])
    same_bag(got.collect(), expected)


def test_date_partitions_replace_only_written_days(spark, data_root, workdir):
    subs, _ = _odd(spark, data_root)
    path = f"{workdir}/store"
    incremental.write_date_partitions(subs, path)
    first = incremental.partition_row_counts(spark, path).collect()
    one_day = subs.where(F.to_date("submitted_at") == F.lit(dt.date(2026, 3, 2)))
    incremental.write_date_partitions(one_day, path)
    same_bag(incremental.partition_row_counts(spark, path).collect(), first)
    days = [n for n in os.listdir(path) if n.startswith("submitted_on=")]
    assert len(days) == len(first)
