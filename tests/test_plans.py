"""Physical plans: filters reach the scan, no Python in the marts, no row fan-out."""

from scoremart import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_push_filters_and_prune_columns(spark, data_root):
    plan = _plan(jobs.difficulty_ratings(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(score), GreaterThanOrEqual(score,0.0)" in plan
    assert "ReadSchema: struct<id_assessment:bigint,score:double>" in plan


def test_marts_run_without_python(spark, data_root):
    for name in ("mean_scores", "pass_rates", "difficulty_ratings", "course_marks",
                 "running_mean_scores", "score_percentile_in_presentation"):
        plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_pass_rates_have_no_expand(spark, data_root):
    plan = _plan(jobs.pass_rates(spark, f"{data_root}/sf0.001"))
    assert "Expand" not in plan


def test_top_students_limit_before_shuffle(spark, data_root):
    plan = _plan(jobs.top_students_per_presentation(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_catalog_joins_broadcast(spark, data_root):
    plan = _plan(jobs.presentation_score_summary(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan


def test_daily_volume_scans_once(spark, data_root):
    plan = _plan(jobs.daily_submission_volume(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 1


def test_rollup_computes_the_pass_join_once(spark, data_root):
    plan = _plan(jobs.pass_rate_rollup(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 2


def test_mean_scores_join_adds_no_exchange(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.mean_scores(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2
