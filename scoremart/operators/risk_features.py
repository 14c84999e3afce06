"""Training rows for early-warning models: what was known of each student at the end of each teaching week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremart.functions.scores import is_valid
from scoremart.functions.time import MICROS_PER_DAY
from scoremart.operators.joins import broadcast_if_small
from scoremart.operators.marts import ENROLMENT_KEY, PRESENTATION

WEEK = 7 * MICROS_PER_DAY
SOON_WEEKS = 4


def _calendar(courses: DataFrame) -> DataFrame:
    """Each presentation's start (microseconds) and number of whole teaching weeks."""
    longest = courses.agg(F.max("length_days")).first()[0]
    days = F.coalesce("length_days", F.lit(longest).cast("int"))
    return (courses.dropDuplicates(PRESENTATION)
            .select(*PRESENTATION, (F.unix_date("starts_on") * F.lit(MICROS_PER_DAY)).alias("start"),
                    F.floor(days / 7).cast("int").alias("weeks")))


def _first_week_after(ts: str) -> Column:
    """The first week whose end lies after a time."""
    return (F.floor((F.unix_micros(ts) - F.col("start")) / F.lit(WEEK)) + 1).cast("int")


def _enrolled_weeks(enrolments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per enrolment key: the weeks at whose end the student is enrolled, some weeks beyond the last included."""
    ends = F.col("weeks") + SOON_WEEKS
    # Someone who leaves at the very end of a week is still enrolled then.
    left = F.floor((F.unix_micros("unregistered_at") - F.col("start")) / F.lit(WEEK)).cast("int")
    spells = (enrolments.where("id_student IS NOT NULL").join(broadcast_if_small(calendar), PRESENTATION)
              .select(*ENROLMENT_KEY, F.greatest(F.lit(1), _first_week_after("registered_at")).alias("first"),
                      F.least(ends, F.coalesce(left, ends)).alias("last")).where("first <= last"))
    return (spells.groupBy(*ENROLMENT_KEY).agg(F.collect_set(F.struct("first", "last")).alias("spells"))
            .select(*ENROLMENT_KEY, F.array_distinct(F.flatten(F.transform(
                "spells", lambda s: F.sequence(s["first"], s["last"])))).alias("enrolled")))


def _weekly_totals(submissions: DataFrame, catalog: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per enrolment key: ``totals`` lists the student's running totals at each week that changed them, in order.

    A student's submissions to an assessment become one row per week before anything else.
    """
    due = F.when(F.col("due_day").isNotNull(), F.greatest(F.lit(1), (F.floor(F.col("due_day") / 7) + 1).cast("int")))
    items = (catalog.select("id_assessment", *PRESENTATION, due.alias("due_week")).distinct()
             .join(F.broadcast(calendar), PRESENTATION))
    week = F.greatest(F.lit(1), _first_week_after("loaded_at"))
    arrived = (submissions.where("id_student IS NOT NULL").join(broadcast_if_small(items), "id_assessment")
               .withColumn("week", week).where("week <= weeks")
               .groupBy(*ENROLMENT_KEY, "id_assessment", "due_week", "week")
               .agg(F.max(F.when(is_valid("score"), F.col("score"))).alias("best"))
               .repartition(*ENROLMENT_KEY))  # every later step stays within an enrolment
    earlier = (Window.partitionBy(*ENROLMENT_KEY, "id_assessment", "due_week").orderBy("week")
               .rowsBetween(Window.unboundedPreceding, -1))
    arrived = arrived.withColumns({"before": F.max("best").over(earlier), "is_first": F.count("*").over(earlier) == 0})
    gain = F.coalesce(F.greatest("best", "before") - F.coalesce("before", F.lit(0.0)), F.lit(0.0))
    scored = (F.col("before").isNull() & F.col("best").isNotNull()).cast("int")
    part = lambda week, submitted, best_sum, scored, in_time: F.struct(
        week.alias("week"), submitted.alias("submitted"), best_sum.alias("best_sum"), scored.alias("scored"), in_time.alias("in_time"))
    news = part(F.col("week"), F.col("is_first").cast("int"), gain, scored, F.lit(0))
    # Submitted work stops counting as missable from the week in which it is both due and there.
    done = F.when(F.col("is_first") & F.col("due_week").isNotNull(),
                  part(F.greatest("week", "due_week"), F.lit(0), F.lit(0.0), F.lit(0), F.lit(1)))
    names = ("submitted", "best_sum", "scored", "in_time")
    weekly = (arrived.select(*ENROLMENT_KEY, F.inline(F.array_compact(F.array(news, done))))
              .groupBy(*ENROLMENT_KEY, "week").agg(*(F.sum(n).alias(n) for n in names)))
    by_week = Window.partitionBy(*ENROLMENT_KEY).orderBy("week")
    total = F.struct("week", *(F.sum(n).over(by_week).alias(n) for n in names))
    return (weekly.select(*ENROLMENT_KEY, total.alias("total"))
            .groupBy(*ENROLMENT_KEY).agg(F.sort_array(F.collect_list("total")).alias("totals")))


def weekly_risk_features(enrolments: DataFrame, courses: DataFrame, catalog: DataFrame, submissions: DataFrame) -> DataFrame:
    """One row per student, presentation and week at whose end the student is enrolled.

    Only submissions loaded before ``as_of``, the end of the week, count: ``submitted``
    assessments, the mean of their best valid scores, and ``missed`` ones that were due.
    ``withdrew_soon`` tells whether the student is no longer enrolled four weeks later.

    An enrolment's weeks and totals are short lists until the end, so neither submissions nor
    weeks are moved between tasks once for every week that follows them.
    """
    calendar = _calendar(courses)
    dues = (catalog.where("due_day IS NOT NULL").select("id_assessment", *PRESENTATION, "due_day").distinct()
            .groupBy(*PRESENTATION).agg(F.collect_list("due_day").alias("dues")))
    known = calendar.join(dues, PRESENTATION, "left")
    due = F.when(F.col("dues").isNull(), 0).otherwise(F.size(F.filter("dues", lambda day: day < 7 * F.col("week"))))
    state = (_enrolled_weeks(enrolments, calendar).join(_weekly_totals(submissions, catalog, calendar), ENROLMENT_KEY, "left")
             .join(broadcast_if_small(known), PRESENTATION))
    weeks = F.transform(F.filter("enrolled", lambda week: week <= F.col("weeks")), lambda week: F.struct(
        week.alias("week"), F.try_element_at(F.filter("totals", lambda t: t["week"] <= week), F.lit(-1)).alias("total"),
        (~F.array_contains("enrolled", week + SOON_WEEKS)).alias("withdrew_soon")))
    return (state.select(*ENROLMENT_KEY, "start", "dues", F.inline(weeks))
            .select(*ENROLMENT_KEY, "week", F.timestamp_micros(F.col("start") + F.col("week") * F.lit(WEEK)).alias("as_of"),
                    F.coalesce("total.submitted", F.lit(0)).cast("bigint").alias("submitted"),
                    F.try_divide("total.best_sum", "total.scored").alias("mean_best"),
                    (due - F.coalesce("total.in_time", F.lit(0))).cast("bigint").alias("missed"), "withdrew_soon"))


WEEKLY_RISK_FEATURES_SQL = """
    WITH ends AS (
        SELECT DISTINCT code_module, code_presentation, starts_on, week::INT AS week,
               (starts_on + 7 * week::INT)::TIMESTAMPTZ AS as_of
        FROM course_info, UNNEST(RANGE(1, 1000)) weeks(week)
        WHERE 7 * week <= COALESCE(length_days, (SELECT MAX(length_days) FROM course_info))),
    students AS (
        SELECT DISTINCT i.id_student, e.* FROM student_info i JOIN ends e USING (code_module, code_presentation)
        WHERE i.id_student IS NOT NULL AND registered_at < as_of AND (unregistered_at IS NULL OR unregistered_at >= as_of)),
    work AS (
        SELECT s.id_student, s.code_module, s.code_presentation, s.week, a.id_assessment,
               COUNT(t.id_student) > 0 AS submitted, MAX(t.score) FILTER (t.score BETWEEN 0 AND 100) AS best,
               ANY_VALUE(starts_on + due_day < starts_on + 7 * week) AS due
        FROM students s JOIN assessment_info a USING (code_module, code_presentation)
        LEFT JOIN student_assessment t
          ON t.id_student = s.id_student AND t.id_assessment = a.id_assessment AND t.loaded_at < s.as_of
        GROUP BY ALL),
    features AS (
        SELECT id_student, code_module, code_presentation, week, COUNT(*) FILTER (submitted) AS submitted,
               AVG(best) AS mean_best, COUNT(*) FILTER (due AND NOT submitted) AS missed
        FROM work GROUP BY ALL)
    SELECT s.id_student, s.code_module, s.code_presentation, s.week, s.as_of, COALESCE(submitted, 0) AS submitted, mean_best,
           COALESCE(missed, 0) AS missed,
           NOT EXISTS (SELECT 1 FROM student_info i
                       WHERE i.id_student = s.id_student AND i.code_module = s.code_module
                         AND i.code_presentation = s.code_presentation AND registered_at < as_of + INTERVAL 28 DAY
                         AND (unregistered_at IS NULL OR unregistered_at >= as_of + INTERVAL 28 DAY)) AS withdrew_soon
    FROM students s LEFT JOIN features USING (id_student, code_module, code_presentation, week)
"""
