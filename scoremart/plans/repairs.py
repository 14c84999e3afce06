"""Repair enrolments with a missing or misspelt module or presentation code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.operators.joins import broadcast_if_small
from scoremart.operators.marts import ENROLMENT_KEY, PRESENTATION


def spelling(code: str) -> Column:
    """What all spellings of a code share: no outer white space, upper-case letters."""
    return F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


SPELLED = [f"{c}_spelled" for c in PRESENTATION]


def _with_spelling(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: spelling(c) for name, c in zip(SPELLED, PRESENTATION)})


def _only(candidates: DataFrame, key: list[str], name: str) -> DataFrame:
    """Per ``key``, its candidate presentation as the struct ``name``, where there is just one."""
    return (candidates.groupBy(*key).agg(F.count("*").alias("n"), F.first(F.struct(*PRESENTATION)).alias(name))
            .where("n = 1").drop("n"))


def presentations_by_work(enrolments: DataFrame, presentations: DataFrame, catalog: DataFrame,
                          submissions: DataFrame) -> DataFrame:
    """For enrolments that lack a code, the only presentation that the student's submissions leave open.

    The student must have submitted one of its assessments and have no complete enrolment on
    it. Returns ``id_student``, the enrolment's codes as ``own`` and the presentation as ``by_work``.
    """
    named = enrolments.where("id_student IS NOT NULL")
    complete = F.col("code_module").isNotNull() & F.col("code_presentation").isNotNull()
    named = _with_spelling(named.select(*ENROLMENT_KEY))
    module, run = SPELLED
    gaps = named.where(~complete).select("id_student", F.struct(*PRESENTATION).alias("own"),
                                         F.col(module).alias("own_module"), F.col(run).alias("own_run")).distinct()
    students = gaps.select("id_student").distinct()
    offered = catalog.select("id_assessment", *PRESENTATION).join(broadcast_if_small(presentations), PRESENTATION, "left_semi")
    worked = (submissions.select("id_student", "id_assessment").join(students, "id_student", "left_semi")
              .join(broadcast_if_small(offered), "id_assessment").select(*ENROLMENT_KEY).distinct())
    taken = named.where(complete).join(students, "id_student", "left_semi").select("id_student", *SPELLED).distinct()
    free = _with_spelling(worked).join(taken, ["id_student", *SPELLED], "left_anti")
    fits = F.coalesce("own_module", module) == F.col(module), F.coalesce("own_run", run) == F.col(run)
    return _only(gaps.join(free, "id_student").where(fits[0] & fits[1]), ["id_student", "own"], "by_work")


def judge_enrolments(enrolments: DataFrame, courses: DataFrame, catalog: DataFrame, submissions: DataFrame) -> DataFrame:
    """``enrolments`` with ``new_module``, ``new_presentation`` and ``status``: ok, repaired or unrepairable.

    A row is ok if it names a student and a presentation of ``courses``. Another one is
    repaired if a single presentation fits it: by spelling if it has both codes, else by what
    the student has submitted. Copies of a row stay.
    """
    presentations = courses.select(*PRESENTATION).distinct()
    by_work = presentations_by_work(enrolments, presentations, catalog, submissions)
    by_spelling = _only(_with_spelling(presentations), SPELLED, "by_spelling")
    exact = presentations.select(*PRESENTATION, F.lit(True).alias("exact"))
    own = F.struct(*PRESENTATION)
    matched = (_with_spelling(enrolments)
               .join(broadcast_if_small(exact), PRESENTATION, "left")
               .join(broadcast_if_small(by_spelling), SPELLED, "left").alias("e")
               .join(by_work.alias("w"), (F.col("e.id_student") == F.col("w.id_student")) & (own == F.col("w.own")), "left")
               .select("e.*", "by_work"))
    new = F.when(F.col("id_student").isNotNull(), F.when(F.col("exact"), own).otherwise(F.coalesce("by_spelling", "by_work")))
    status = (F.when(F.col("new").isNull(), "unrepairable").when(F.col("exact"), "ok").otherwise("repaired"))
    return matched.withColumn("new", new).select(
        *enrolments.columns, F.col("new.code_module").alias("new_module"),
        F.col("new.code_presentation").alias("new_presentation"), status.alias("status"))


def repair_enrolments(spark: SparkSession, enrolments: DataFrame, courses: DataFrame, catalog: DataFrame,
                      submissions: DataFrame, warehouse, judged_dir: str) -> DataFrame:
    """Write usable rows to the table ``enrolments`` and the others to ``enrolment_quarantine``; return all, judged."""
    judge_enrolments(enrolments, courses, catalog, submissions).write.parquet(judged_dir)
    judged = spark.read.parquet(judged_dir)
    repaired = {"code_module": F.col("new_module"), "code_presentation": F.col("new_presentation")}
    warehouse.replace("enrolments", judged.where("status <> 'unrepairable'").withColumns(repaired).select(*enrolments.columns))
    warehouse.replace("enrolment_quarantine", judged.where("status = 'unrepairable'").select(*enrolments.columns))
    return judged.select(*ENROLMENT_KEY, "registered_at", "new_module", "new_presentation", "status")


REPAIRED_ENROLMENTS_SQL = r"""
    WITH runs AS (
        SELECT DISTINCT code_module AS m, code_presentation AS p, UPPER(TRIM(code_module, E' \t\r\n')) AS um,
               UPPER(TRIM(code_presentation, E' \t\r\n')) AS up
        FROM course_info),
    rows_in AS (
        SELECT ROW_NUMBER() OVER () AS line, *, UPPER(TRIM(code_module, E' \t\r\n')) AS um,
               UPPER(TRIM(code_presentation, E' \t\r\n')) AS up
        FROM student_info),
    worked AS (
        SELECT DISTINCT s.id_student, a.code_module AS m, a.code_presentation AS p
        FROM student_assessment s JOIN assessment_info a USING (id_assessment)),
    candidates AS (
        SELECT e.line, r.m, r.p
        FROM rows_in e JOIN runs r ON COALESCE(e.um, r.um) = r.um AND COALESCE(e.up, r.up) = r.up
        WHERE (e.um IS NOT NULL AND e.up IS NOT NULL)
           OR (EXISTS (SELECT 1 FROM worked w WHERE w.id_student = e.id_student AND w.m = r.m AND w.p = r.p)
               AND NOT EXISTS (SELECT 1 FROM rows_in o WHERE o.id_student = e.id_student AND o.um = r.um AND o.up = r.up))),
    chosen AS (SELECT line, MIN(m) AS m, MIN(p) AS p FROM candidates GROUP BY line HAVING COUNT(*) = 1),
    judged AS (
        SELECT e.*, c.m, c.p, CASE
            WHEN e.id_student IS NULL THEN 'unrepairable'
            WHEN EXISTS (SELECT 1 FROM runs r WHERE r.m = e.code_module AND r.p = e.code_presentation) THEN 'ok'
            WHEN c.m IS NOT NULL THEN 'repaired' ELSE 'unrepairable' END AS status
        FROM rows_in e LEFT JOIN chosen c USING (line))
    SELECT id_student, code_module, code_presentation, registered_at,
           CASE status WHEN 'ok' THEN code_module WHEN 'repaired' THEN m END AS new_module,
           CASE status WHEN 'ok' THEN code_presentation WHEN 'repaired' THEN p END AS new_presentation, status
    FROM judged
"""
