"""Hand-off files, typed loads and atomic table replacement."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scoremart.plans import loads
from scoremart.schemas import MEAN_SCORES, PASS_RATES
from scoremart.sources import csv_handoff
from scoremart.sources.warehouse import ParquetWarehouse
from tests.helpers import same_bag

# Awkward but made-up text values for the round trip.
TRICKY = [
    (1, "A,B", '"quoted"', "  outer blanks  "),
    (2, "", None, "line\nbreak"),
    (3, "ÄÖÜ é", "tab\there", "x" * 500),
    (None, None, None, None),
    (1, "A,B", '"quoted"', "  outer blanks  "),
]
SCHEMA = "id_student bigint, code_module string, code_presentation string, region_name string"


def test_handoff_roundtrip_keeps_text(spark, workdir):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    back = csv_handoff.roundtrip(spark, df, f"{workdir}/handoff")
    assert all(t == "string" for _, t in back.dtypes)
    expected = [tuple("" if v is None else str(v) for v in row) for row in TRICKY]
    same_bag(back.collect(), expected)


def test_handoff_empty_result_is_readable(spark, workdir):
    df = spark.createDataFrame([], SCHEMA)
    assert csv_handoff.roundtrip(spark, df, f"{workdir}/empty").count() == 0


def test_handoff_replaces_earlier_output(spark, workdir):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    csv_handoff.export_csv(df, f"{workdir}/h")
    csv_handoff.export_csv(df.limit(1), f"{workdir}/h")
    assert csv_handoff.read_csv_text(spark, f"{workdir}/h", df.columns).count() == 1


def _mean_rows(spark, rows):
    return spark.createDataFrame(
        rows, "id_student bigint, code_module string, code_presentation string, "
              "mean_score double, num_assessments bigint")


def test_load_replaces_and_is_repeatable(spark, workdir):
    wh = ParquetWarehouse(spark, f"{workdir}/wh")
    first = _mean_rows(spark, [(1, "AAA", None, 50.0, 2), (2, None, "T", 0.0, 1)])
    out = loads.load_through_handoff(spark, first, MEAN_SCORES, wh, f"{workdir}/h1")
    same_bag(out.collect(), [(1, "AAA", "", 50.0, 2), (2, "", "T", 0.0, 1)])
    out = loads.load_through_handoff(spark, first, MEAN_SCORES, wh, f"{workdir}/h2")
    assert out.count() == 2


def test_overlong_code_fails_and_keeps_old_rows(spark, workdir):
    wh = ParquetWarehouse(spark, f"{workdir}/wh")
    good = _mean_rows(spark, [(1, "AAA", "T1", 50.0, 2)])
    loads.load_through_handoff(spark, good, MEAN_SCORES, wh, f"{workdir}/h1")
    bad = _mean_rows(spark, [(1, "ABCDEFGHIJK", "T1", 50.0, 2)])
    with pytest.raises(Exception):
        loads.load_through_handoff(spark, bad, MEAN_SCORES, wh, f"{workdir}/h2")
    same_bag(wh.read("student_mean_scores").collect(), [(1, "AAA", "T1", 50.0, 2)])


def test_count_beyond_32_bits_fails(spark, workdir):
    wh = ParquetWarehouse(spark, f"{workdir}/wh")
    bad = _mean_rows(spark, [(1, "AAA", "T1", 50.0, 2 ** 33)])
    with pytest.raises(Exception):
        loads.load_through_handoff(spark, bad, MEAN_SCORES, wh, f"{workdir}/h")
    assert wh.count("student_mean_scores") == 0


def test_non_numeric_text_fails_conversion(spark):
    text = spark.createDataFrame([("x", "A", "T", "1.5", "abc")],
                                 ", ".join(f"{c} string" for c in MEAN_SCORES.columns))
    with pytest.raises(Exception):
        loads.to_table_layout(text, MEAN_SCORES).collect()


def test_pass_rate_rows_without_module_are_dropped(spark, workdir):
    wh = ParquetWarehouse(spark, f"{workdir}/wh")
    rows = spark.createDataFrame(
        [("AAA", None, 6, 0, 0.0), (None, "T3", 6, 3, 50.0), ("", "T4", 6, 1, 10.0)],
        "code_module string, code_presentation string, total_students bigint, "
        "passed_students bigint, pass_rate double")
    out = loads.load_through_handoff(spark, rows, PASS_RATES, wh, f"{workdir}/h")
    same_bag(out.collect(), [("AAA", "", 6, 0, 0.0)])


def test_failed_replace_keeps_old_rows(spark, workdir):
    wh = ParquetWarehouse(spark, f"{workdir}/wh")
    wh.replace("t", spark.range(5))
    failing = spark.range(10).withColumn(
        "id", F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id"))
        .cast(LongType()))
    with pytest.raises(Exception):
        wh.replace("t", failing)
    assert wh.count("t") == 5
    wh.replace("t", spark.range(3))
    assert wh.count("t") == 3


def test_typed_load_rows_statuses(spark):
    rows = spark.createDataFrame(
        [("1", "AAA", None), ("-2", "abcdefghijk", "T"), ("", "A", "B"), (None, "A", "B"),
         ("3x", "A", "B"), ("+4", None, "T")],
        "id_student string, code_module string, code_presentation string")
    same_bag(loads.typed_load_rows(rows).collect(), [
        (1, "AAA", "", "ok"), (None, "abcdefghijk", "T", "rejected"),
        (None, "A", "B", "rejected"), (4, "", "T", "ok")])


def test_require_fields(spark):
    rows = spark.createDataFrame([(1, "A"), (None, "A"), (2, None), (3, ""), (4, " ")],
                                 "id_student bigint, code_module string")
    same_bag(loads.require_fields(rows, ["id_student", "code_module"]).collect(),
             [(1, "A"), (4, " ")])


def test_row_count_audit_reports_zero(spark):
    audit = loads.row_count_audit({"a": spark.range(3), "b": spark.range(0)})
    same_bag(audit.collect(), [("a", 3), ("b", 0)])


def test_csv_scan_infers_types_by_header(spark, workdir):
    path = f"{workdir}/scan.csv"
    with open(path, "w", newline="") as f:
        f.write("score,id_student,code_module\r\n55.5,101,AAA\r\n,102,\" b,b\"\r\n")
    df = csv_handoff.csv_scan(spark, path)
    assert dict(df.dtypes) == {"score": "double", "id_student": "int", "code_module": "string"}
    same_bag(df.collect(), [(55.5, 101, "AAA"), (None, 102, " b,b")])
