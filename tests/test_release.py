"""The research release against plain Python, and its promises on whole tables."""

import hashlib
import hmac
import os
from collections import Counter

from pyspark.sql import functions as F

from scoremart import jobs, tables
from scoremart.operators import cohorts
from scoremart.plans import release

SECRET = b"made up for this test"


def test_groups_match_plain_python(spark, data_root):
    latest = cohorts.latest_enrolments(tables.enrolments(spark, f"{data_root}/odd"))
    rows = [[r.id_student, r.code_module, r.code_presentation, r.region_name, r.age_band] for r in latest.collect()]
    for column in (3, 4):
        sizes = Counter(tuple(r[1:]) for r in rows)
        rows = [r if sizes[tuple(r[1:])] >= 5 else [None if i == column else v for i, v in enumerate(r)] for r in rows]
    sizes = Counter(tuple(r[1:]) for r in rows)
    expected = Counter(tuple(r) for r in rows if sizes[tuple(r[1:])] >= 5)
    released = release.generalise(latest).select("id_student", *release.GROUP).collect()
    assert 0 < len(released) < len(rows)
    assert Counter(tuple(r) for r in released) == expected


def test_pseudonym_is_a_keyed_hash(spark):
    row = spark.range(42, 43).select(release.pseudonym(F.col("id"), SECRET).alias("p")).first()
    assert row.p == hmac.new(SECRET, b"42", hashlib.sha256).hexdigest()


def test_submissions_follow_their_enrolments(spark, data_root, workdir):
    tables_dir, out = f"{data_root}/sf0.001", os.path.join(workdir, "release")
    args = [tables.submissions(spark, tables_dir), tables.assessments(spark, tables_dir), tables.courses(spark, tables_dir)]
    enrolments = tables.enrolments(spark, tables_dir)
    people = release.publish(spark, cohorts.latest_enrolments(enrolments), *args, SECRET, out, os.path.join(workdir, "private"))
    work = spark.read.parquet(f"{out}/submissions")
    assert sorted(os.listdir(out)) == ["enrolments", "submissions"]
    assert "id_student" not in people.columns + work.columns
    assert work.count() > 0 and work.where("days_since_start is null").count() == 0
    assert work.join(people, ["pseudonym", "code_module", "code_presentation"], "left_anti").count() == 0
    assert people.groupBy(*release.GROUP).count().agg(F.min("count")).first()[0] >= 5


def test_each_release_has_its_own_pseudonyms(spark, data_root):
    first, second = (jobs.research_release(spark, f"{data_root}/sf0.001") for _ in range(2))
    assert first.count() == second.count() > 0
    assert first.join(second, "pseudonym", "left_semi").count() == 0
