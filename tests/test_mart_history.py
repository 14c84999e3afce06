"""Monthly mart history against the marts computed anew for every month."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scoremart import tables
from scoremart.plans import mart_history
from scoremart.sources.warehouse import ParquetWarehouse
from tests.helpers import same_bag


def test_a_run_for_one_month_leaves_the_others(spark, data_root, workdir):
    subs, enrs = (read(spark, f"{data_root}/odd") for read in (tables.submissions, tables.enrolments))
    warehouse = ParquetWarehouse(spark, os.path.join(workdir, "warehouse"))
    mart_history.backfill_marts(spark, subs, enrs, warehouse, os.path.join(workdir, "all"))
    before = [tuple(r) for r in warehouse.read(mart_history.TABLE).collect()]
    month = mart_history.covered_months(subs)[2]
    again = mart_history.backfill_marts(spark, subs, enrs, warehouse, os.path.join(workdir, "one"), [month])
    assert {r.as_of.date() for r in again.collect()} == {month}
    same_bag([tuple(r) for r in warehouse.read(mart_history.TABLE).collect()], before)
    # Without the enrolments, the month loses its rows of two marts and the others keep theirs.
    mart_history.backfill_marts(spark, subs, enrs.limit(0), warehouse, os.path.join(workdir, "none"), [month])
    at = dt.datetime.combine(month, dt.time())
    left = warehouse.read(mart_history.TABLE)
    assert left.where((F.col("as_of") == at) & (F.col("mart") != "difficulty_ratings")).isEmpty()
    as_of = warehouse.read(mart_history.TABLE).columns.index("as_of")
    same_bag([tuple(r) for r in left.where(F.col("as_of") != at).collect()], [r for r in before if r[as_of] != at])


def test_no_submissions_give_no_months(spark, data_root, workdir):
    subs, enrs = (read(spark, f"{data_root}/odd") for read in (tables.submissions, tables.enrolments))
    warehouse = ParquetWarehouse(spark, os.path.join(workdir, "warehouse"))
    assert mart_history.backfill_marts(spark, subs.limit(0), enrs, warehouse, os.path.join(workdir, "sums")).isEmpty()


def test_mean_scores_of_all_months_need_no_side_in_the_drivers_memory(spark, workdir):
    month = dt.date(2026, 3, 1)
    students = spark.createDataFrame(
        [(1, month, 150.0, 2, 2, 1)], "id_student long, since date, score_sum double, n_scores long, n_with_assessment long, passes long")
    students.write.parquet(f"{workdir}/students")
    spark.createDataFrame([(1, "A", "2026A", month), (1, "A", "2026A", dt.date(2026, 4, 1))],
                          "id_student long, code_module string, code_presentation string, since date").write.parquet(f"{workdir}/enrolled")
    months = [dt.date(2026, m, 1) for m in (2, 3, 4, 5)]
    rows = mart_history._mean_scores(spark.read.parquet(f"{workdir}/students"), spark.read.parquet(f"{workdir}/enrolled"), months)
    found = [tuple(r) for r in rows.orderBy("month").select("month", "mean_score", "num_assessments", "changed").collect()]
    assert found == [(months[1], 75.0, 2, True), (months[2], 75.0, 4, True), (months[3], 75.0, 4, False)]
    assert "Broadcast" not in rows._jdf.queryExecution().toString()
