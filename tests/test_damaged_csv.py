"""Damaged CSV lines cost no other line, in archives and in landed files; unfinished markers don't count."""

import io
import json
import zipfile

import pytest

from scoremart.plans import loads, refresh
from scoremart.sources import archives, csv_handoff, fs

# Made-up export with a quote that never closes, a Latin-1 byte and a very long field.
LINES = [b'1,"MTH214,2026A', b"2,Caf\xe9,2026A", b"3," + b"x" * 140_000 + b",2026A", b"4,MTH214,2026A"]
CONTENT = b"id_student,code_module,code_presentation\n" + b"\n".join(LINES) + b"\n"


# More made-up damage: bare carriage returns, quotes in odd places, blank lines, too few and too many fields.
ODD = ["7,A\rB,2026A", '8,"A""B",2026A', '9,"A"B,2026A', "10", "11,A,2026A,more,still", "", "   ", '12,A,"2026\rA', "abc,A,B",
       " 13 ,A,B", "99999999999999999999,A,B", '"",A,B', '14,"A,B",C', "\x0b15,A,B", "16,\u2028,B"]


def zipped(spark, content, name="a/studentInfo.csv"):
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w") as z:
        z.writestr(name, content)
    return spark.createDataFrame([("x.zip", bytearray(payload.getvalue()))], "archive_path string, payload binary")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["128m", "64"])
def test_landed_and_archived_lines_read_alike(spark, tmp_path, end, split_bytes):
    content = ("\ufeffid_student,code_module,code_presentation" + end + end.join(ODD * 3)).encode()
    (tmp_path / "studentInfo.csv").write_bytes(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)  # the smaller one splits the file many times
    try:
        landed = csv_handoff.read_csv_by_header(spark, str(tmp_path / "studentInfo.csv"))
        rows = [tuple(r) for r in landed.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    archived = archives.archive_enrolment_text(zipped(spark, content)).select(*landed.columns).collect()
    key = lambda r: [x or "" for x in r]
    assert sorted(rows, key=key) == sorted(map(tuple, archived), key=key) and len(rows) == 3 * (len(ODD) - 1)
    assert ("7", "A\rB", "2026A") in rows


def test_ids_that_are_no_numbers_are_rejected(spark):
    content = "id_student,code_module,code_presentation\n" + "\n".join(ODD)
    text = archives.archive_enrolment_text(zipped(spark, content))
    found = {r.status: [] for r in loads.typed_load_rows(text).collect()}
    for r in loads.typed_load_rows(text).collect():
        found[r.status].append(r.id_student)
    assert sorted(found["ok"]) == [7, 8, 9, 10, 11, 12, 13, 14, 16] and found["rejected"] == [None] * 4


def test_a_payload_is_sent_once_for_all_its_members(spark, tmp_path):
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w") as z:
        for i in range(6):
            z.writestr(f"d{i}/file{i}.csv", f"a\n{i}\n")
    bundles = spark.createDataFrame([(p, bytearray(payload.getvalue())) for p in ("x.zip", "y.zip")], "archive_path string, payload binary")
    winners = archives.landing_winners(archives.csv_discovery(archives.zip_members(bundles)))
    sent = archives.payloads_to_land(winners, bundles).collect()
    assert [(r.archive_path, len(r.members)) for r in sent] == [("y.zip", 6)]
    assert archives.land_archives(bundles, f"{tmp_path}/landing").count() == 6
    assert (tmp_path / "landing" / "file3.csv").read_text() == "a\n3\n"


def test_every_archived_line_is_a_row(spark):
    assert sorted(r.id_student for r in archives.archive_enrolments(zipped(spark, CONTENT)).collect()) == [1, 2, 3, 4]


def test_every_landed_line_is_a_row(spark, tmp_path):
    (tmp_path / "studentInfo.csv").write_bytes(CONTENT)
    assert sorted(r.id_student for r in refresh.landed_enrolments(spark, str(tmp_path)).collect()) == [1, 2, 3, 4]


def test_marker_appears_whole(spark, tmp_path):
    marker = f"{tmp_path}/_DONE"
    fs.touch(spark, marker, json.dumps({"n": 1}))
    assert json.loads(fs.read_text(spark, marker)) == {"n": 1}
    assert [n for n in fs.list_names(spark, str(tmp_path)) if not n.startswith(".")] == ["_DONE"]
