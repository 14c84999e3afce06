"""Hand-built enrolments and submissions with hand-computed marts.

Each row group exercises one business rule: duplicate enrolments, zero and
out-of-range scores, the exact pass mark, NULL ids and codes, too-small
groups, rounding of halves and the unrounded label.
"""

import pytest
from pyspark.sql import functions as F
from scoremart.plans.refresh import refresh_marts
from scoremart.sources.warehouse import ParquetWarehouse
from tests.helpers import same_bag

ENROLMENT_GROUPS = [
    ("AAA", "T1", [1, 2, 2, 3, 4, 5, 6, 7]),
    ("BBB", "T1", [1, 7, 8, 9, 10]),
    ("CCC", "T2", [11, 12, 13, 14, 15, 16]),
    (None, "T3", [11, 12, 13, 14, 15, 16]),
    (None, None, [3]),
    ("DDD", "T1", [None]),
]

SUBMISSION_GROUPS = [
    (1, 1, [80, 60, 0]),
    (1, 2, [40, None]),
    (1, 3, [39]),
    (2, 4, [0, -5]),
    (2, 5, [110]),
    (None, 5, [90]),
    (3, 7, [None]),
    (10, 99, [40] * 5 + [60] * 5),
    (11, 99, [70] * 10),
    (12, 99, [50] * 9 + [0, None, -1, 101]),
    (13, 99, [100] * 9 + [None]),
    (14, 99, [50] * 249 + [49]),
    (15, 99, [0] * 10),
    (16, 99, [1] * 23 + [0] * 17),
    (17, 99, [100] * 10),
]


@pytest.fixture(scope="module")
def golden(spark):
    enr = [(sid, m, p) for m, p, ids in ENROLMENT_GROUPS for sid in ids]
    sub = [(a, s, None if v is None else float(v)) for a, s, vals in SUBMISSION_GROUPS
           for v in vals]
    enrolments = spark.createDataFrame(
        enr, "id_student bigint, code_module string, code_presentation string")
    submissions = spark.createDataFrame(
        sub, "id_assessment bigint, id_student bigint, score double")
    return submissions, enrolments


def test_refresh_loads_and_audits(spark, golden, workdir):
    subs, enrs = golden
    warehouse = ParquetWarehouse(spark, f"{workdir}/warehouse")
    audit = refresh_marts(spark, subs, enrs, warehouse, f"{workdir}/handoff")
    same_bag(audit.collect(), [("student_mean_scores", 6), ("module_pass_rates", 2),
                               ("assessment_difficulty", 7)])
    loaded = warehouse.read("student_mean_scores")
    assert loaded.where(F.col("code_module") == "").count() == 1
    assert dict(loaded.dtypes)["num_assessments"] == "int"
    rates = {(r.code_module, r.code_presentation): r.pass_rate
             for r in warehouse.read("module_pass_rates").collect()}
    assert rates[("CCC", "T2")] == 0.0 and ("", "T3") not in rates
    again = refresh_marts(spark, subs, enrs, warehouse, f"{workdir}/handoff")
    same_bag(again.collect(), audit.collect())


def test_empty_input_empties_tables(spark, golden, workdir):
    subs, enrs = golden
    warehouse = ParquetWarehouse(spark, f"{workdir}/warehouse")
    refresh_marts(spark, subs, enrs, warehouse, f"{workdir}/handoff")
    audit = refresh_marts(spark, subs.limit(0), enrs.limit(0), warehouse, f"{workdir}/handoff")
    assert sorted(r.row_count for r in audit.collect()) == [0, 0, 0]
