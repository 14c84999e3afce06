"""Column types of export files that the test makes up, damaged lines included."""

import io
import zipfile

from scoremart import jobs
from scoremart.sources.archives import archive_enrolments
from scoremart.sources.export_schema import export_schema

SCHEMA = "archive_path string, payload binary"


def _archive(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def test_types_and_counts(spark):
    long = b"9" * 140_000
    payload = _archive({
        "x/studentInfo.csv": b'id_student,"region, name",credits,note,mixed\r\n'
                             b'1,North,60,,1\r\n+2," 7",1e2,,2.5\r\n\r\n-3,"open,4\r\n4,\xe9,.5,,' + long + b"\r\n5\r\n",
        "y/studentAssessment.csv": b"score,big\n?,9223372036854775808\n50,1\n",
        "studentInfo.csv": b"id_student,code_module",
        "z/studentInfo.csv": b"", "other.csv": b"a,b\n1,2\n"})
    found = export_schema(spark.createDataFrame([("a.zip", payload)], SCHEMA))
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted([
        ("x/studentInfo.csv", 1, "id_student", "integer", 5, 0),
        ("x/studentInfo.csv", 2, "region, name", "text", 5, 1),
        ("x/studentInfo.csv", 3, "credits", "decimal", 5, 2),
        ("x/studentInfo.csv", 4, "note", "text", 5, 5),
        ("x/studentInfo.csv", 5, "mixed", "decimal", 5, 2),
        ("y/studentAssessment.csv", 1, "score", "text", 2, 0),
        ("y/studentAssessment.csv", 2, "big", "decimal", 2, 0),
        ("studentInfo.csv", 1, "id_student", "text", 0, 0),
        ("studentInfo.csv", 2, "code_module", "text", 0, 0)])


def test_carriage_return_inside_a_line_is_kept(spark):
    payload = _archive({"studentInfo.csv": b"id_student,code_module,code_presentation\n1,A\rB,2026A\n2,C,2026A\n"})
    rows = archive_enrolments(spark.createDataFrame([("a.zip", payload)], SCHEMA)).collect()
    assert sorted((r.id_student, r.code_module) for r in rows) == [(1, "A\rB"), (2, "C")]


def test_every_archive_is_reported(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    found = jobs.export_schema_report(spark, tables_dir)
    keys = found.select("archive_path", "member", "position")
    assert keys.distinct().count() == found.count() > 0
    assert found.select("archive_path").distinct().count() == spark.read.parquet(f"{tables_dir}/bundles.parquet").count()
