"""Export archives built in the test: listing, discovery, landing and parsing."""

import datetime as dt
import io
import os
import zipfile

import pytest

from scoremart.plans.refresh import refresh_marts_from_archives
from scoremart.sources import archives
from scoremart.sources.warehouse import ParquetWarehouse
from tests.helpers import same_bag

# Made-up export files with the dirt real exports carry.
INFO_A = b'id_student,code_module,code_presentation,region_name,age_band\r\n' \
         b'101,AAA,2026A,North,16-24\r\n102," aaa",2026A,"Low, Unit 7",25-34\r\n' \
         b'103,BBB,,South,65+\r\n101,AAA,2026A,North,16-24\r\n'
SCORES_A = b'id_assessment,id_student,score,date_submitted\n' \
           b'1,101,55,10\n1,102,?,11\n2,103,,12\n2,101,120.5,13\n,101,40,14\n'
INFO_B = b'code_presentation,id_student,code_module\n2026B,201,CCC\n2026B,202,CCC\n'
SCORES_B = b'score,id_student,id_assessment\n70,201,3\n-5,202,3\n 80 ,202,4\n'


def _zip(members) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


ARCHIVES = [
    ("/inbox/a.zip", [("exp/studentInfo.csv", INFO_A),
                      ("exp/scores/studentAssessment.csv", SCORES_A),
                      ("exp/readme.txt", b"hello"), ("exp/SUMMARY.CSV", b"x"),
                      ("__MACOSX/exp/._studentInfo.csv", b"\x00\xff\xfe"),
                      ("exp/old/", b""), ("exp/empty.csv", b"")]),
    ("/inbox/b.zip", [("exp/studentInfo.csv", INFO_B),
                      ("exp/scores/studentAssessment.csv", SCORES_B),
                      ("../up.csv", b"a,b\n1,2\n")]),
]


@pytest.fixture(scope="module")
def bundles(spark):
    rows = [(i, path, dt.datetime(2026, 3, 1 + i), bytearray(_zip(members)))
            for i, (path, members) in enumerate(ARCHIVES)]
    return spark.createDataFrame(
        rows, "bundle_id long, archive_path string, received_at timestamp, payload binary")


def test_zip_members_lists_everything(bundles):
    got = archives.zip_members(bundles).collect()
    expected = [(path, name, len(data)) for path, members in ARCHIVES
                for name, data in members]
    same_bag(got, expected)


def test_csv_discovery_is_case_sensitive(bundles):
    got = {(r.member, r.file_name) for r in
           archives.csv_discovery(archives.zip_members(bundles)).collect()}
    assert ("exp/SUMMARY.CSV", "SUMMARY.CSV") not in got
    assert ("__MACOSX/exp/._studentInfo.csv", "._studentInfo.csv") in got
    assert ("../up.csv", "up.csv") in got
    assert ("exp/empty.csv", "empty.csv") in got


def test_land_archives_picks_greatest_and_copies_bytes(spark, bundles, workdir):
    landing = f"{workdir}/landing"
    manifest = {r.file_name: r for r in archives.land_archives(bundles, landing).collect()}
    assert manifest["studentInfo.csv"].archive_path == "/inbox/b.zip"
    assert manifest["studentInfo.csv"].candidates == 2
    assert manifest["empty.csv"].size == 0
    assert manifest["up.csv"].member == "../up.csv"
    files = sorted(n for n in os.listdir(landing) if not n.startswith("."))
    assert files == sorted(["studentInfo.csv", "studentAssessment.csv", "empty.csv", "up.csv"])
    assert [n for n in os.listdir(landing) if n.startswith(".")] == ["._studentInfo.csv"]
    with open(f"{landing}/studentInfo.csv", "rb") as f:
        assert f.read() == INFO_B
    assert not os.path.exists(f"{workdir}/up.csv")


def test_archive_enrolments_by_header(bundles):
    got = archives.archive_enrolments(bundles).select(
        "archive_path", "id_student", "code_module", "code_presentation").collect()
    same_bag(got, [
        ("/inbox/a.zip", 101, "AAA", "2026A"), ("/inbox/a.zip", 102, " aaa", "2026A"),
        ("/inbox/a.zip", 103, "BBB", None), ("/inbox/a.zip", 101, "AAA", "2026A"),
        ("/inbox/b.zip", 201, "CCC", "2026B"), ("/inbox/b.zip", 202, "CCC", "2026B")])


def test_archive_submissions_quarantine(spark, bundles, workdir):
    got = archives.archive_submissions(bundles, quarantine_dir=f"{workdir}/q").select(
        "id_assessment", "id_student", "score", "score_ok").collect()
    same_bag(got, [(1, 101, 55.0, True), (1, 102, None, False), (2, 103, None, True),
                   (2, 101, 120.5, True), (None, 101, 40.0, True), (3, 201, 70.0, True),
                   (3, 202, -5.0, True), (4, 202, 80.0, True)])
    quarantined = spark.read.parquet(f"{workdir}/q").collect()
    assert [r.raw for r in quarantined] == ["1,102,?,11"]


def test_refresh_from_archives(spark, bundles, workdir):
    wh = ParquetWarehouse(spark, f"{workdir}/wh")
    audit = refresh_marts_from_archives(spark, bundles, f"{workdir}/landing", wh,
                                        f"{workdir}/handoff")
    counts = {r.table_name: r.row_count for r in audit.collect()}
    # Landed files are those of b.zip: students 201 and 202 on CCC 2026B.
    assert counts == {"student_mean_scores": 2, "module_pass_rates": 0,
                      "assessment_difficulty": 0}
    means = {r.id_student: r.mean_score for r in wh.read("student_mean_scores").collect()}
    assert means == {201: 70.0, 202: 80.0}
