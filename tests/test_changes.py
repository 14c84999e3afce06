"""The change report on small tables that the test builds, and its sums on real marts."""

import os

from scoremart import jobs
from scoremart.plans import changes


def test_kinds_of_change(spark, workdir):
    schema = "code string, run string, mean double, n bigint"
    earlier = spark.createDataFrame([("a", "1", 0.3, 1), ("b", "1", 2.0, 2), (None, "1", None, 3), ("c", "1", 1.0, 4)], schema)
    later = spark.createDataFrame([("a", "1", 0.1 + 0.2, 1), ("b", "1", 2.1, 2), (None, "1", None, 3), ("d", "1", 1.0, 4)], schema)
    report = changes.report_changes(spark, {"m": (earlier, later, ["code", "run"])}, os.path.join(workdir, "changes"))
    assert [tuple(r) for r in report.collect()] == [("m", 1, 1, 1, 2)]
    written = {r.code: (r.kind, r.earlier and r.earlier.mean, r.later and r.later.mean)
               for r in spark.read.parquet(os.path.join(workdir, "changes", "m")).collect()}
    assert written == {"b": ("changed", 2.0, 2.1), "c": ("removed", 1.0, None), "d": ("added", None, 1.0)}


def test_counts_add_up_to_the_marts(spark, data_root):
    tables_dir = f"{data_root}/odd"
    report = {r.mart: r for r in jobs.refresh_change_report(spark, tables_dir).collect()}
    assert set(report) == {"mean_scores", "pass_rates", "difficulty_ratings"}
    for mart, r in report.items():
        assert r.added + r.changed + r.unchanged == getattr(jobs, mart)(spark, tables_dir).count()
    assert report["mean_scores"].changed > 0
