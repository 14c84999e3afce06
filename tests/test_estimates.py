"""Estimated marks beat a plain guess on held-out marks, from which they learn nothing."""

from pyspark.sql import functions as F

from scoremart import tables
from scoremart.operators import estimates
from scoremart.sources.warehouse import ParquetWarehouse


def _estimate(spark, folder, submissions, path):
    warehouse = ParquetWarehouse(spark, path)
    rows = estimates.estimated_marks(tables.enrolments(spark, folder), tables.assessments(spark, folder), submissions, warehouse)
    return rows, warehouse


def test_better_than_a_plain_guess_and_blind_to_the_holdout(spark, data_root, workdir):
    folder = f"{data_root}/odd"
    submissions = tables.submissions(spark, folder)
    rows, warehouse = _estimate(spark, folder, submissions, f"{workdir}/all")
    quality = warehouse.read(estimates.QUALITY).first()
    assert quality.held_out > 5000 and quality.error < 0.75 * quality.plain_error
    assert rows.count() == rows.select(*estimates.KEY).distinct().count()
    assert rows.where("estimated_score IS NULL OR estimated_score NOT BETWEEN 0 AND 100").isEmpty()
    # Other marks in the held-out places change no estimate.
    changed = submissions.withColumn("score", F.when(estimates.is_held_out(), 1.0).otherwise(F.col("score")))
    again, _ = _estimate(spark, folder, changed, f"{workdir}/changed")
    moved = rows.join(again.withColumnRenamed("estimated_score", "other"), estimates.KEY)
    assert moved.where("abs(estimated_score - other) > 1e-6").isEmpty() and moved.count() == rows.count()


def test_without_any_mark(spark, data_root, workdir):
    folder = f"{data_root}/odd"
    rows, _ = _estimate(spark, folder, tables.submissions(spark, folder).limit(0), workdir)
    assert [r[0] for r in rows.select("estimated_score").distinct().collect()] == [50.0]


def test_marks_are_learned_from_one_list_per_student_and_shared_assessments_estimated_once(spark, workdir):
    enrolments = spark.createDataFrame([(1, "A", "2026A"), (1, "B", "2026A"), (2, "B", "2026A"), (2, "B", "2026A")],
                                       "id_student long, code_module string, code_presentation string")
    catalog = spark.createDataFrame([(11, "A", "2026A"), (11, "B", "2026A"), (12, "B", "2026A")],
                                    "id_assessment long, code_module string, code_presentation string")
    submissions = spark.createDataFrame([(1, 11, 40.0), (1, 12, 60.0), (2, 11, 50.0), (2, 12, 70.0)],
                                        "id_student long, id_assessment long, score double")
    warehouse = ParquetWarehouse(spark, workdir)
    rows = estimates.estimated_marks(enrolments, catalog, submissions, warehouse)
    assert sorted((r.id_student, r.id_assessment) for r in rows.collect()) == [(1, 11), (1, 12), (2, 11), (2, 12)]
    assert sorted((r.id_student, len(r.marks)) for r in warehouse.read(estimates.MARKS).collect()) == [(1, 2), (2, 2)]
