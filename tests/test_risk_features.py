"""Weekly risk features: an enrolment's weeks are listed only after all data has been moved."""

from scoremart import tables
from scoremart.operators import risk_features


def test_no_shuffle_after_the_weeks_are_listed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = risk_features.weekly_risk_features(tables.enrolments(spark, folder), tables.courses(spark, folder),
                                              tables.assessments(spark, folder), tables.submissions(spark, folder))
    above, *rest = rows._jdf.queryExecution().executedPlan().toString().split("Generate")
    assert rest and "Exchange" not in above
    assert rows.count() == rows.select("id_student", "code_module", "code_presentation", "week").distinct().count() > 0
