"""A student holding a third of all submissions and a very large presentation.

The rows are made up for the test. Hot groups take the bucketed paths; the
results must equal the plain SQL statements.
"""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoremart import tables
from scoremart.operators import attempts
from scoremart.operators.grouped import rank_desc
from tests.helpers import matches_sql, same_bag

HOT_STUDENT = 99_000_000_001


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    base = tables.submissions(spark, f"{data_root}/odd")
    n = base.count()
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    hot = (spark.range(n // 2)
           .select(F.lit(14134).cast("long").alias("id_assessment"),
                   F.lit(HOT_STUDENT).cast("long").alias("id_student"),
                   (F.lit(start) + F.make_interval(mins=(F.col("id") % 5000).cast("int")))
                   .alias("submitted_at"),
                   F.lit(False).alias("carried_over"),
                   ((F.col("id") % 201) / 2.0).alias("score"),
                   F.lit(start).alias("loaded_at")))
    base.unionByName(hot).write.parquet(f"{folder}/student_assessment.parquet")
    enrolments = tables.enrolments(spark, f"{data_root}/odd")
    extra = spark.range(3000).select(
        (F.col("id") + 98_000_000_000).alias("id_student"), F.lit("UNI100").alias("code_module"),
        F.lit("2026A").alias("code_presentation"))
    (enrolments.unionByName(extra, allowMissingColumns=True)
     .unionByName(spark.createDataFrame([(HOT_STUDENT, "UNI100", "2026A")],
                                        "id_student long, code_module string, "
                                        "code_presentation string"),
                  allowMissingColumns=True)
     .write.parquet(f"{folder}/student_info.parquet"))
    return folder


def test_running_means_with_hot_student(spark, skewed):
    subs = tables.submissions(spark, skewed)
    out = attempts.running_mean_scores(subs)
    matches_sql(out, skewed, attempts.RUNNING_MEAN_SCORES_SQL)


def test_rank_with_one_shared_value_and_nulls(spark):
    # Made-up rows: a large group where every value ties, plus small mixed groups.
    rows = ([("big", None, 100.0)] * 4000
            + [(g, "p", float(v)) for g in ("a", "b") for v in (1, 2, 2, 3, 5.5, 5.5)]
            + [(None, None, 7.0), (None, None, 8.0)])
    df = spark.createDataFrame(rows, "g string, h string, v double")
    got = rank_desc(df, ["g", "h"], "v", F.floor(F.col("v") / 2))
    w = Window.partitionBy("g", "h")
    expected = (df.withColumn("rank", F.rank().over(w.orderBy(F.col("v").desc())))
                .withColumn("group_rows", F.count(F.lit(1)).over(w)))
    same_bag(got.select("g", "h", "v", "rank", "group_rows").collect(),
             expected.select("g", "h", "v", "rank", "group_rows").collect())
