"""The backlog load against a plain reading of the same archives, also after a stop and in two deliveries."""

import io
import re
import zipfile
from collections import Counter

import pytest

from scoremart import tables
from scoremart.plans import backlog
from scoremart.sources.csv_handoff import split_fields
from scoremart.sources.warehouse import ParquetWarehouse

SCHEMA = "bundle_id long, archive_path string, received_at timestamp, payload binary"


def _value(name, kind, text):
    """(value, whether it is in order) of one field."""
    if not text:
        return None, name != "id_student"
    if kind == "bigint":
        ok = re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")) and -2**63 <= int(text) < 2**63
        return (int(text), True) if ok else (None, False)
    if kind == "double":
        try:
            return float(text), not re.search("[a-df-z_]", text.lower())
        except ValueError:
            return None, False
    return text, not name.startswith("code_") or len(text) <= 10


def plain_ledger(bundles):
    """Counts by reading every archive in order, one line after the other."""
    out, seen = {}, {table: set() for table in backlog.FEEDS}
    for row in sorted(bundles, key=lambda r: (r.received_at, r.bundle_id)):
        for table, (file, columns) in backlog.FEEDS.items():
            n = Counter()
            archive = zipfile.ZipFile(io.BytesIO(bytes(row.payload)))
            for member in archive.namelist():
                if member.rsplit("/", 1)[-1] != file:
                    continue
                first, *lines = archive.read(member).decode("utf-8-sig", "replace").split("\n")
                header = [h.strip() for h in split_fields(first.rstrip("\r"))]
                for line in filter(None, (text.rstrip("\r") for text in lines)):
                    fields = dict(reversed(list(zip(header, split_fields(line)))))
                    values = [_value(name, kind, fields.get(name)) for name, kind in columns.items()]
                    key = tuple(v for v, _ in values)
                    kind = "rejected" if not all(ok for _, ok in values) else "repeated" if key in seen[table] else "loaded"
                    if kind == "loaded":
                        seen[table].add(key)
                    n[kind] += 1
            out[row.bundle_id, table] = (sum(n.values()), n["rejected"], n["repeated"], n["loaded"])
    return out, {table: len(rows) for table, rows in seen.items()}


def _ledger(rows):
    return {(r.bundle_id, r.table_name): (r.lines, r.rejected, r.repeated, r.loaded) for r in rows.collect()}


def _archive(number, day, **files):
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w") as archive:
        for name, text in files.items():
            archive.writestr(f"export/{name}.csv", text)
    return number, "same/path.zip", f"2026-01-{day:02} 00:00:00", payload.getvalue()


@pytest.fixture()
def made_up(spark):
    """Archives made up for the test, with damaged lines, repeats within and across archives and a missing column."""
    head = "id_student,code_module,code_presentation,region_name,age_band\n"
    rows = [
        _archive(2, 5, studentInfo=head + "1,A,B,North,16-24\n 1 ,A,B,North,16-24\n,A,B,,\nx,A,B,,\n2,ABCDEFGHIJK,B,,\n\n3,A\n"),
        _archive(1, 9, studentInfo="code_module,id_student\nA,3\nA,4\n99999999999999999999,9\n",
                 studentAssessment="id_assessment,id_student,score,date_submitted\n7,1,50,3\n7,1, 50.0 ,3\n7,1,?,3\n7,1,5e1,3\n,1,,\n"),
        _archive(3, 9, studentAssessment="id_assessment,id_student,score,date_submitted\n7,+1,50.,3\n7,1,50,\"3\"\n7,1,50,4\n1.5,1,50,4\n"),
        _archive(4, 1, readme="nothing to load\n"),
    ]
    return spark.createDataFrame(rows, "bundle_id long, archive_path string, received_at string, payload binary").selectExpr(
        "bundle_id", "archive_path", "CAST(received_at AS TIMESTAMP) AS received_at", "payload")


def test_given_archives(spark, data_root, workdir):
    bundles = tables.bundles(spark, f"{data_root}/odd")
    warehouse = ParquetWarehouse(spark, f"{workdir}/warehouse")
    expected, stored = plain_ledger(bundles.collect())
    assert _ledger(backlog.import_backlog(spark, bundles, warehouse, f"{workdir}/work")) == expected
    assert {table: warehouse.count(table) for table in stored} == stored
    assert warehouse.count("student_mean_scores") > 0


def test_stopped_and_later_loads_count_every_archive_once(spark, made_up, workdir, monkeypatch):
    expected, stored = plain_ledger(made_up.collect())
    assert expected[2, "enrolments"] == (6, 3, 1, 2) and expected[1, "submissions"] == (5, 1, 2, 2)
    assert expected[4, "submissions"] == (0, 0, 0, 0)
    warehouse = ParquetWarehouse(spark, f"{workdir}/warehouse")
    early = made_up.where("bundle_id IN (2, 4)")

    def stop(*args):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(backlog, "refresh_marts", stop)
        with pytest.raises(InterruptedError):
            backlog.import_backlog(spark, early, warehouse, f"{workdir}/first")
    backlog.import_backlog(spark, early, warehouse, f"{workdir}/second")
    assert _ledger(backlog.import_backlog(spark, made_up, warehouse, f"{workdir}/third")) == expected
    assert _ledger(backlog.import_backlog(spark, made_up, warehouse, f"{workdir}/fourth")) == expected
    assert {table: warehouse.count(table) for table in stored} == stored
    reasons = {(r.bundle_id, r.raw): r.reason for r in warehouse.read(backlog.QUARANTINE).collect()}
    assert len(reasons) == sum(n[1] for n in expected.values())
    assert reasons[2, "x,A,B,,"] == "id_student is not a 64-bit integer"
    assert reasons[1, "7,1,?,3"] == "score is not a number"
