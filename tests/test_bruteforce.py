"""Queries without a plain SQL form, checked against straightforward Python versions."""

import csv
import io
import math
import re
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from scoremart import jobs, tables
from scoremart.plans.refresh import refresh_marts_from_archives
from tests.helpers import same_bag


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def archives_in_python(spark, odd):
    rows = tables.bundles(spark, odd).select("archive_path", "payload").collect()
    return [(r.archive_path, zipfile.ZipFile(io.BytesIO(bytes(r.payload)))) for r in rows]


def test_zip_members(spark, odd, archives_in_python):
    expected = [(p, i.filename, i.file_size) for p, z in archives_in_python for i in z.infolist()]
    same_bag(jobs.zip_members(spark, odd).collect(), expected)


def test_land_archives_manifest(spark, odd, archives_in_python):
    by_name = {}
    for p, z in archives_in_python:
        for i in z.infolist():
            if i.filename.endswith(".csv"):
                by_name.setdefault(i.filename.rsplit("/", 1)[-1], []).append(
                    (p, i.filename, i.file_size))
    expected = [(name, *max(c)[:2], max(c)[2], len(c)) for name, c in by_name.items()]
    same_bag(jobs.land_archives(spark, odd).collect(), expected)


def _parse(z, info, required):
    text = z.read(info).decode("utf-8-sig")
    reader = csv.reader(io.StringIO(text, newline=""))
    header = [h.strip() for h in next(reader)]
    if not all(r in header for r in required):
        return []
    return [dict(zip(header, f)) for f in reader if f]


def _int(v):
    v = (v or "").strip()
    return int(v) if re.fullmatch(r"[+-]?\d+", v) else None


def test_archive_enrolments(spark, odd, archives_in_python):
    expected = []
    for p, z in archives_in_python:
        for i in z.infolist():
            if i.filename.rsplit("/", 1)[-1] == "studentInfo.csv":
                for rec in _parse(z, i, ("id_student", "code_module", "code_presentation")):
                    expected.append((p, i.filename, _int(rec.get("id_student")),
                                     rec.get("code_module") or None,
                                     rec.get("code_presentation") or None))
    same_bag(jobs.archive_enrolments(spark, odd).collect(), expected)


def test_archive_submissions(spark, odd, archives_in_python):
    number = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*")
    expected = []
    for p, z in archives_in_python:
        for i in z.infolist():
            if i.filename.rsplit("/", 1)[-1] == "studentAssessment.csv":
                for rec in _parse(z, i, ("id_assessment", "id_student", "score")):
                    text = rec.get("score") or None
                    ok = text is None or bool(number.fullmatch(text))
                    score = float(text) if text is not None and ok else None
                    expected.append((p, i.filename, _int(rec.get("id_assessment")),
                                     _int(rec.get("id_student")), score, ok))
    same_bag(jobs.archive_submissions(spark, odd).collect(), expected)


def test_student_transcripts(spark, odd):
    latest = jobs.latest_enrolments(spark, odd).collect()
    marks = {(r.id_student, r.code_module, r.code_presentation): r.course_mark
             for r in jobs.course_marks(spark, odd).collect()}
    per_student = {}
    for r in latest:
        per_student.setdefault(r.id_student, []).append(
            (r.code_presentation, r.code_module, r.final_result,
             marks.get((r.id_student, r.code_module, r.code_presentation))))
    expected = []
    for sid, entries in per_student.items():
        entries.sort(key=lambda e: (e[0], e[1]))
        expected.append((sid, len(entries), [(m, p, f, c) for p, m, f, c in entries]))
    same_bag(jobs.student_transcripts(spark, odd).collect(), expected)


def test_approx_distinct_students_within_five_percent(spark, odd):
    exact = {(r.code_module, r.code_presentation): r.n for r in
             tables.enrolments(spark, odd).groupBy("code_module", "code_presentation")
             .agg(F.count_distinct("id_student").alias("n")).collect()}
    got = jobs.approx_distinct_students(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.code_module, r.code_presentation)]
        assert (r.approx_students == 0) if n == 0 else abs(r.approx_students - n) <= 0.05 * n


def test_approx_score_quantiles_rank_error(spark, odd):
    valid = (tables.submissions(spark, odd)
             .where("id_assessment IS NOT NULL AND score BETWEEN 0 AND 100")
             .groupBy("id_assessment").agg(F.sort_array(F.collect_list("score")).alias("v"))
             .collect())
    values = {r.id_assessment: r.v for r in valid}
    got = jobs.approx_score_quantiles(spark, odd).collect()
    assert len(got) == len(values)
    for r in got:
        v = values[r.id_assessment]
        assert r.n == len(v)
        for p, q in ((0.5, r.q50), (0.9, r.q90)):
            target = math.ceil(p * len(v))
            positions = [i + 1 for i, x in enumerate(v) if x == q]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * len(v) + 1


def test_typed_load_rows(spark, odd):
    rows = jobs.archive_enrolments(spark, odd).collect()
    expected = []
    for r in rows:
        if r.id_student is None:
            continue
        m, p = r.code_module or "", r.code_presentation or ""
        ok = len(m) <= 10 and len(p) <= 10
        expected.append((r.archive_path, r.member, r.id_student if ok else None, m, p,
                         "ok" if ok else "rejected"))
    same_bag(jobs.typed_load_rows(spark, odd).collect(), expected)


def test_csv_discovery(spark, odd, archives_in_python):
    expected = [(p, i.filename, i.filename.rsplit("/", 1)[-1], i.file_size)
                for p, z in archives_in_python for i in z.infolist()
                if i.filename.endswith(".csv")]
    same_bag(jobs.csv_discovery(spark, odd).collect(), expected)
