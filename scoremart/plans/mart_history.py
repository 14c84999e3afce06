"""The three marts as they would have stood at the start of each month.

Submissions count from the first month that begins after they were loaded, enrolments from the
first one after registration. Rows are added up once per student or assessment and such a month;
only these sums are carried on to the later months, so the submissions are not read again for
every month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremart.functions.scores import difficulty_label, is_passing, is_positive, is_valid, percentage, round_half_up
from scoremart.functions.time import MICROS_PER_DAY, utc_date
from scoremart.operators.marts import ENROLMENT_KEY, PRESENTATION
from scoremart.plans.changes import values_differ

MARTS = {"mean_scores": ENROLMENT_KEY, "pass_rates": PRESENTATION, "difficulty_ratings": ["id_assessment"]}
TABLE = "mart_history"
_CENTRE = 50.0  # squares are summed around it, which keeps the deviation exact for whole and half marks


def month_after(ts: str) -> Column:
    """First day of the first month (UTC) that begins after a time."""
    return F.add_months(F.trunc(utc_date(ts), "month"), 1)


def _carried_on(rows: DataFrame, months: list[dt.date]) -> DataFrame:
    """Each row once for every one of ``months`` from its month ``since`` on, as ``month``."""
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("since"))
    return rows.withColumn("month", F.explode(later)).drop("since")


def _sums(*names: str) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _totals_by_month(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """One row per key: ``name`` lists the running totals after each month ``since`` in which ``rows`` add something."""
    sums = [c for c in rows.columns if c not in ("since", *key)]
    by_month = Window.partitionBy(*key).orderBy("since")
    running = rows.select(*key, F.struct("since", *(F.sum(c).over(by_month).alias(c) for c in sums)).alias("total"))
    return running.groupBy(*key).agg(F.sort_array(F.collect_list("total")).alias(name))


def _mean_scores(students: DataFrame, enrolments: DataFrame, months: list[dt.date]) -> DataFrame:
    """The mart's rows of ``months`` with ``changed``.

    What a student and an enrolment add per month are short lists, joined before they are carried
    on to later months. Neither side is broadcast, as both grow with the number of students.
    """
    scored = students.where("n_scores > 0").select("id_student", "since", "score_sum", "n_scores", "n_with_assessment")
    copies = enrolments.groupBy(*ENROLMENT_KEY, "since").agg(F.count("*").alias("copies"))
    both = _totals_by_month(copies, ENROLMENT_KEY, "enrolled").join(
        _totals_by_month(scored, ["id_student"], "scored").hint("merge"), "id_student")

    def at(parts: str, month: Column) -> Column:
        return F.try_element_at(F.filter(parts, lambda p: p["since"] <= month), F.lit(-1)).alias(parts)

    states = both.select(*ENROLMENT_KEY, F.transform(F.array(*map(F.lit, months)), lambda month: F.struct(
        month.alias("month"), at("enrolled", month), at("scored", month))).alias("states"))
    # Each month's totals beside those of the month listed before it.
    pairs = F.transform("states", lambda later, i: F.struct(F.get("states", i - 1).alias("earlier"), later.alias("later")))
    rows = states.select(*ENROLMENT_KEY, F.inline(pairs)).where("later.enrolled IS NOT NULL AND later.scored IS NOT NULL")

    def row(of: str) -> Column:
        return F.struct((F.col(f"{of}.scored.score_sum") / F.col(f"{of}.scored.n_scores")).alias("mean_score"),
                        (F.col(f"{of}.scored.n_with_assessment") * F.col(f"{of}.enrolled.copies")).alias("num_assessments"))

    there = (F.col("earlier.enrolled").isNotNull() & F.col("earlier.scored").isNotNull()
             & (F.col("earlier.month") == F.add_months("later.month", -1)))
    rows = rows.select(F.col("later.month").alias("month"), *ENROLMENT_KEY, F.when(there, row("earlier")).alias("earlier"),
                       row("later").alias("later"))
    return _marked(rows.select("*", "later.*"), ["mean_score", "num_assessments"])


def _pass_rates(students: DataFrame, enrolments: DataFrame, months: list[dt.date], min_students: int) -> DataFrame:
    passed = students.where("passes > 0").groupBy("id_student").agg(F.min("since").alias("passed"))
    enrolled = enrolments.groupBy(*ENROLMENT_KEY).agg(F.min("since").alias("since"))
    groups = enrolled.join(passed.hint("merge"), "id_student", "left").groupBy(*PRESENTATION, "since", "passed").agg(F.count("*").alias("n"))
    counts = _carried_on(groups, months).groupBy(*PRESENTATION, "month").agg(
        F.sum("n").alias("total_students"),
        F.sum(F.when(F.col("passed") <= F.col("month"), F.col("n")).otherwise(0)).alias("passed_students"))
    return counts.where(F.col("total_students") >= min_students).select(
        "month", *PRESENTATION, "total_students", "passed_students",
        percentage("passed_students", "total_students").alias("pass_rate"))


def _difficulty_ratings(submissions: DataFrame, months: list[dt.date], min_submissions: int) -> DataFrame:
    off = F.col("score") - _CENTRE
    parts = submissions.where(is_valid("score")).groupBy("id_assessment", month_after("loaded_at").alias("since")).agg(
        F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(off).alias("off"), F.sum(off * off).alias("squares"))
    sums = (_carried_on(parts, months).groupBy("id_assessment", "month")
            .agg(*_sums("n", "total", "off", "squares")).where(F.col("n") >= min_submissions))
    n, mean = F.col("n"), F.col("total") / F.col("n")
    variance = F.greatest(F.col("squares") - F.col("off") * F.col("off") / n, F.lit(0.0)) / (n - 1)
    return sums.select("month", "id_assessment", round_half_up(mean).alias("avg_score"),
                       round_half_up(F.sqrt(variance)).alias("score_stddev"), n.alias("num_submissions"),
                       difficulty_label(mean).alias("difficulty_level"))


def _marked(rows: DataFrame, values: list[str]) -> DataFrame:
    """``rows`` with ``changed``: whether their structs ``earlier`` and ``later`` differ in ``values``."""
    return rows.withColumn("changed", F.col("earlier").isNull() | values_differ(rows, values)).drop("earlier", "later")


def _with_changes(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with ``changed``: whether the mart did not have the same row one month earlier."""
    values = [c for c in rows.columns if c not in ("month", *key)]
    by_month = Window.partitionBy(*key).orderBy("month")
    row = F.struct(*values)
    earlier = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag(row).over(by_month))
    return _marked(rows.withColumns({"earlier": earlier, "later": row}), values)


def covered_months(submissions: DataFrame) -> list[dt.date]:
    """First days of the months from the first one after the earliest load to the first one after the latest."""
    since = month_after("loaded_at")
    first, last = submissions.agg(F.min(since), F.max(since)).first()
    months = []
    while first and first <= last:
        months.append(first)
        first = (first + dt.timedelta(days=31)).replace(day=1)
    return months


def backfill_marts(spark: SparkSession, submissions: DataFrame, enrolments: DataFrame, warehouse, sums_dir: str,
                   months: list[dt.date] | None = None, min_students: int = 6, min_submissions: int = 10) -> DataFrame:
    """Write the marts of ``months`` (first days; default: all) to the table ``mart_history``; count rows and changes.

    The table holds all three marts, told apart by ``mart``, with ``as_of`` and ``changed``.
    All marts of a month are replaced in one step, so two runs at a time never mix in one
    month; other months stay as they are.
    """
    covered = covered_months(submissions)
    wanted = [m for m in covered if months is None or m in months]
    report = "as_of timestamp, mart string, row_count bigint, changed bigint"
    if not wanted:
        return spark.createDataFrame([], report)
    before = {(m - dt.timedelta(days=1)).replace(day=1) for m in wanted}
    needed = [m for m in covered if m in before or m in wanted]

    scored = F.when(is_positive("score"), F.col("score"))
    (submissions.where("id_student IS NOT NULL").groupBy("id_student", month_after("loaded_at").alias("since"))
     .agg(F.sum(scored).alias("score_sum"), F.count(scored).alias("n_scores"),
          F.count(F.when(scored.isNotNull(), F.col("id_assessment"))).alias("n_with_assessment"),
          F.count_if(is_positive("score") & is_passing("score")).alias("passes")).write.parquet(sums_dir))
    students = spark.read.parquet(sums_dir)
    enrolled = enrolments.where("id_student IS NOT NULL").select(*ENROLMENT_KEY, month_after("registered_at").alias("since"))
    tables = {"mean_scores": _mean_scores(students, enrolled, needed),
              "pass_rates": _with_changes(_pass_rates(students, enrolled, needed, min_students), MARTS["pass_rates"]),
              "difficulty_ratings": _with_changes(_difficulty_ratings(submissions, needed, min_submissions), MARTS["difficulty_ratings"])}
    history = None
    for mart in MARTS:
        rows = tables[mart].withColumn("mart", F.lit(mart))
        history = rows if history is None else history.unionByName(rows, allowMissingColumns=True)
    as_of = F.timestamp_micros(F.unix_date("month").cast("long") * MICROS_PER_DAY)
    history = history.where(F.col("month").isin(wanted)).withColumn("as_of", as_of).drop("month")
    warehouse.replace_parts(TABLE, history, utc_date("as_of").cast("string"), [str(m) for m in wanted])

    counts = warehouse.read(TABLE).groupBy("as_of", "mart").agg(
        F.count("*").alias("row_count"), F.count_if("changed").alias("changed"))
    listed = spark.createDataFrame([(m, mart) for m in wanted for mart in MARTS], "month date, mart string")
    return (listed.select(as_of.alias("as_of"), "mart").join(counts, ["as_of", "mart"], "left")
            .fillna(0, ["row_count", "changed"]))
