"""Estimated marks for exam boards that must replace marks missing through illness.

A mark is taken as the assessment's level plus the student's standing. Both are learned from
all best marks. A standing that rests on few marks is drawn towards the average student, by as
much as marks of one student scatter compared with students among each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremart.operators.catalog import best_valid_scores
from scoremart.operators.joins import broadcast_if_small
from scoremart.operators.marts import PRESENTATION

KEY = ["id_student", "id_assessment"]
LEVELS, STANDINGS, QUALITY = "assessment_levels", "student_standings", "estimate_quality"
MARKS = "marks_by_student"
_MIDDLE = 50.0  # sums of squares are taken around it, which keeps them exact for whole and half marks


def is_held_out() -> Column:
    """Whether a student's mark on an assessment only measures the estimates and is never learned from."""
    return (F.col("id_student") + F.col("id_assessment")) % 5 == 0


def _each_mark(students: DataFrame) -> DataFrame:
    """One row per mark from rows that list a student's ``marks``."""
    return students.withColumn("mark", F.explode("marks")).select(*(c for c in students.columns if c != "marks"), "mark.*")


def _standings(students: DataFrame, levels: DataFrame) -> DataFrame:
    """(id_student, standing) from marks above or below the assessments' levels."""
    above = F.col("mark") - F.col("level")
    sums = (_each_mark(students).join(broadcast_if_small(levels), "id_assessment").groupBy("id_student")
            .agg(F.count("*").alias("n"), F.sum(above).alias("s"), F.sum(above * above).alias("squares")))
    explained = F.col("s") * F.col("s") / F.col("n")
    total = sums.agg(F.sum("n").alias("n"), F.count("*").alias("students"), F.sum(explained).alias("explained"),
                     F.sum(F.col("squares") - explained).alias("rest")).first()
    # One student's marks scatter by ``within``; students differ by ``between``.
    within = (total.rest or 0.0) / max(1, (total.n or 0) - total.students)
    between = ((total.explained or 0.0) - total.students * within) / max(1, total.n or 0)
    standing = F.col("s") / (F.col("n") + F.lit(within / between)) if between > 0 else F.lit(0.0)
    return sums.select("id_student", standing.alias("standing"))


def learn_marks(marks: DataFrame, warehouse, rounds: int = 3) -> None:
    """Store the tables ``assessment_levels`` and ``student_standings`` learned from ``marks``.

    ``marks`` has id_student, id_assessment and mark. Each round sets the standings from the
    levels and then the levels from the standings, so an assessment that mostly strong
    students took is not taken for an easy one. The marks are stored once as a list per student,
    so that a round moves short lists and sums instead of single marks.
    """
    warehouse.replace(MARKS, marks.groupBy("id_student").agg(F.collect_list(F.struct("id_assessment", "mark")).alias("marks")))
    students = warehouse.read(MARKS)
    warehouse.replace(LEVELS, _each_mark(students).groupBy("id_assessment").agg(F.avg("mark").alias("level")))
    for _ in range(rounds):
        warehouse.replace(STANDINGS, _standings(students, warehouse.read(LEVELS)))
        warehouse.replace(LEVELS, _each_mark(students.join(warehouse.read(STANDINGS), "id_student")).groupBy("id_assessment")
                          .agg(F.avg(F.col("mark") - F.col("standing")).alias("level")))


def estimated_marks(enrolments: DataFrame, catalog: DataFrame, submissions: DataFrame, warehouse) -> DataFrame:
    """An estimated mark from 0 to 100 for every enrolled student and assessment of their presentation.

    The learned model stays in ``warehouse``, with the table ``estimate_quality``: the root mean
    squared error over held-out marks, and that of guessing each assessment's mean mark. Marks of
    assessments that nobody has a mark on start from the mean level, or 50 if there are no marks.
    """
    best = best_valid_scores(submissions).where("best_score IS NOT NULL").select(*KEY, F.col("best_score").alias("mark"))
    warehouse.replace("best_marks", best)
    best = warehouse.read("best_marks")
    learn_marks(best.where(~is_held_out()), warehouse)

    # An assessment of several presentations counts in the first one that a student is enrolled in.
    shared = F.collect_set(F.struct(*PRESENTATION)).over(Window.partitionBy("id_assessment"))
    items = catalog.where("id_assessment IS NOT NULL").select("id_assessment", *PRESENTATION).distinct().withColumn("shared", shared)
    enrolled = (enrolments.where("id_student IS NOT NULL").groupBy("id_student")
                .agg(F.collect_set(F.struct(*PRESENTATION)).alias("enrolled")))
    levels = warehouse.read(LEVELS)
    usual = levels.agg(F.avg("level")).first()[0]
    estimate = (F.coalesce("level", F.lit(50.0 if usual is None else usual)) + F.coalesce("standing", F.lit(0.0)))
    warehouse.replace("estimated_marks", (
        enrolled.join(warehouse.read(STANDINGS), "id_student", "left")
        .select("*", F.explode("enrolled").alias("at")).select("*", "at.*").join(broadcast_if_small(items), PRESENTATION)
        .where((F.size("shared") == 1) | (F.col("at") == F.array_min(F.array_intersect("shared", "enrolled"))))
        .join(broadcast_if_small(levels), "id_assessment", "left")
        .select(*KEY, F.greatest(F.lit(0.0), F.least(F.lit(100.0), estimate)).alias("estimated_score"))))
    estimates = warehouse.read("estimated_marks")
    warehouse.replace(QUALITY, holdout_errors(estimates, best))
    return estimates


def holdout_errors(estimates: DataFrame, marks: DataFrame) -> DataFrame:
    """One row: held-out marks, the estimates' root mean squared error and that of a plain guess."""
    held, mark = is_held_out(), F.col("mark") - _MIDDLE
    sums = estimates.join(marks, KEY).groupBy("id_assessment").agg(
        F.count_if(~held).alias("n_learned"), F.sum(F.when(~held, mark)).alias("learned"),
        F.count_if(held).alias("n"), F.sum(F.when(held, mark)).alias("total"), F.sum(F.when(held, mark * mark)).alias("squares"),
        F.sum(F.when(held, F.pow(F.col("mark") - F.col("estimated_score"), 2))).alias("missed_by"))
    overall = sums.agg((F.sum("learned") / F.nullif(F.sum("n_learned"), F.lit(0))).alias("usual"))
    guess = F.coalesce(F.try_divide("learned", "n_learned"), "usual")
    plain = F.col("squares") - 2 * guess * F.col("total") + F.col("n") * guess * guess
    root_mean = lambda total: F.sqrt(F.greatest(F.sum(total), F.lit(0.0)) / F.nullif(F.sum("n"), F.lit(0)))
    return sums.crossJoin(F.broadcast(overall)).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("held_out"), root_mean(F.col("missed_by")).alias("error"), root_mean(plain).alias("plain_error"))
