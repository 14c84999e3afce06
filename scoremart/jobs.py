"""Runnable jobs: each takes a session and the folder holding the source tables.

A job reads the tables it needs (``<folder>/<table>.parquet``), runs its
plan and returns the result as a DataFrame. Jobs that persist data (hand-off
files, warehouse tables, landing folders, stream checkpoints) put it in a
fresh folder under the session's shared work folder (see
``scoremart.session.work_root``).
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart import tables
from scoremart.operators import (
    attainment, attempts, catalog, cohorts, deadlines, distributions, estimates, marts, models,
    progression, quality, rasch, risk_features,
)
from scoremart.plans import (
    backlog, changes, erasure, incremental, loads, mart_history, refresh, release, repairs, student_history as periods,
)
from scoremart.schemas import ASSESSMENT_DIFFICULTY, MEAN_SCORES, PASS_RATES
from scoremart.session import fresh_dir
from scoremart.sources import archives, csv_handoff, export_schema
from scoremart.sources.warehouse import ParquetWarehouse
from scoremart.streaming import archives as stream_archives
from scoremart.streaming import common as stream_common
from scoremart.streaming import jobs as stream_jobs


def _subs(spark, d):
    return tables.submissions(spark, d)


def _enrs(spark, d):
    return tables.enrolments(spark, d)


# Reporting marts

def mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mean_scores(_subs(spark, tables_dir), _enrs(spark, tables_dir))


def pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.pass_rates(_subs(spark, tables_dir), _enrs(spark, tables_dir))


def difficulty_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.difficulty_ratings(_subs(spark, tables_dir))


def sql_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sql_pass_rates(spark, _subs(spark, tables_dir), _enrs(spark, tables_dir))


# Loads and refreshes

def _load(spark, tables_dir, spec, result):
    root = fresh_dir(spark, f"load-{spec.table}")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    return loads.load_through_handoff(spark, result, spec, warehouse, f"{root}/handoff")


def load_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, MEAN_SCORES, mean_scores(spark, tables_dir))


def load_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, PASS_RATES, pass_rates(spark, tables_dir))


def load_difficulty_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, ASSESSMENT_DIFFICULTY, difficulty_ratings(spark, tables_dir))


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.row_count_audit(
        {name: tables.read_table(spark, tables_dir, name) for name in tables.SOURCE_TABLES})


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "refresh")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    return refresh.refresh_marts(spark, _subs(spark, tables_dir), _enrs(spark, tables_dir),
                                 warehouse, f"{root}/handoff")


def restartable_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "restartable-refresh")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    subs, enrs = _subs(spark, tables_dir), _enrs(spark, tables_dir)
    args = (spark, subs, enrs, warehouse, f"{root}/handoff", f"{root}/steps")
    # A controlled stop after the first step, then a restart that resumes.
    if refresh.restartable_refresh(*args, stop_after=1) is not None:
        raise RuntimeError("the refresh did not stop after its first step")
    return refresh.restartable_refresh(*args)


def refresh_marts_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "archive-refresh")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    return refresh.refresh_marts_from_archives(
        spark, tables.bundles(spark, tables_dir), f"{root}/landing", warehouse,
        f"{root}/handoff")


# Archives

def zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.zip_members(tables.bundles(spark, tables_dir))


def csv_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.csv_discovery(zip_members(spark, tables_dir))


def land_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "land")
    return archives.land_archives(tables.bundles(spark, tables_dir), f"{root}/landing")


def archive_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_enrolments(tables.bundles(spark, tables_dir))


def archive_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "archive-submissions")
    return archives.archive_submissions(tables.bundles(spark, tables_dir),
                                        quarantine_dir=f"{root}/quarantine")


def typed_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = archives.archive_enrolment_text(tables.bundles(spark, tables_dir))
    return loads.typed_load_rows(text, key_cols=["archive_path", "member"])


# Catalog-attributed reports

def _cat(spark, d):
    return tables.assessments(spark, d)


def presentation_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.presentation_score_summary(_subs(spark, tables_dir), _cat(spark, tables_dir))


def course_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.course_marks(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                _enrs(spark, tables_dir))


def late_submission_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.late_submission_rates(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                         tables.courses(spark, tables_dir))


def weekly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.weekly_engagement(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                     tables.courses(spark, tables_dir))


def assessment_type_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.assessment_type_difficulty(_subs(spark, tables_dir), _cat(spark, tables_dir))


def cross_module_pass_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.cross_module_pass_credit(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                            _enrs(spark, tables_dir))


# Attempts

def best_attempt_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.best_attempt_scores(_subs(spark, tables_dir))


def first_attempt_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.first_attempt_scores(_subs(spark, tables_dir))


def running_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.running_mean_scores(_subs(spark, tables_dir))


# Distributions

def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.score_histogram(_subs(spark, tables_dir))


def assessment_score_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.assessment_score_quartiles(_subs(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_score_quantiles(_subs(spark, tables_dir))


def approx_distinct_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_distinct_students(_enrs(spark, tables_dir))


def frequent_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.frequent_assessments(_subs(spark, tables_dir))


# Cohorts

def pass_rate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.pass_rate_rollup(_subs(spark, tables_dir), _enrs(spark, tables_dir))


def withdrawal_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.withdrawal_rates(_enrs(spark, tables_dir))


def outcome_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.outcome_matrix(_enrs(spark, tables_dir))


def multi_module_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.multi_module_students(_enrs(spark, tables_dir))


def silent_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.silent_enrolments(_subs(spark, tables_dir), _enrs(spark, tables_dir))


def unenrolled_submitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.unenrolled_submitters(_subs(spark, tables_dir), _enrs(spark, tables_dir))


def top_students_per_presentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.top_students(mean_scores(spark, tables_dir))


def score_percentile_in_presentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The ranking reads the mean scores twice (counts, then rows); write them once.
    path = fresh_dir(spark, "mean-scores")
    mean_scores(spark, tables_dir).write.parquet(path)
    return cohorts.score_percentile(spark.read.parquet(path))


def latest_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.latest_enrolments(_enrs(spark, tables_dir))


def student_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.student_transcripts(latest_enrolments(spark, tables_dir),
                                       course_marks(spark, tables_dir))


# Quality

def duplicate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_submissions(_subs(spark, tables_dir))


def dedupe_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = ParquetWarehouse(spark, fresh_dir(spark, "dedupe") + "/warehouse")
    warehouse.replace("submissions_deduped", quality.distinct_rows(_subs(spark, tables_dir)))
    return warehouse.read("submissions_deduped")


def orphan_assessment_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_assessment_submissions(_subs(spark, tables_dir),
                                                 _cat(spark, tables_dir))


def daily_submission_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_submission_volume(_subs(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_report(_subs(spark, tables_dir))


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "validate-submissions")
    return quality.validate_submissions(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                        _enrs(spark, tables_dir), f"{root}/quarantine",
                                        f"{root}/clean", f"{root}/flagged")


def validate_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "validate-enrolments")
    return quality.validate_enrolments(_enrs(spark, tables_dir),
                                       tables.courses(spark, tables_dir),
                                       f"{root}/quarantine", f"{root}/flagged")


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.require_enrolment_fields(_enrs(spark, tables_dir))


# Hand-off and table replacement

HANDOFF_COLUMNS = ["id_student", "code_module", "code_presentation", "region_name"]


def csv_handoff_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "handoff") + "/enrolments"
    enrs = _enrs(spark, tables_dir).select(*HANDOFF_COLUMNS)
    return csv_handoff.roundtrip(spark, enrs, path)


def replace_enrolment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = ParquetWarehouse(spark, fresh_dir(spark, "enrolment-table") + "/warehouse")
    warehouse.replace("enrolments", _enrs(spark, tables_dir))
    return warehouse.read("enrolments")


# Incremental jobs

def incremental_submission_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = _subs(spark, tables_dir)
    log = incremental.AppendLog(spark, fresh_dir(spark, "curated-submissions"))
    for cutoff in incremental.arrival_cutoffs(subs, 3):
        log.append_after_mark(subs, cutoff)
    return log.read(subs.schema)


def incremental_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = _subs(spark, tables_dir)
    warehouse = ParquetWarehouse(spark, fresh_dir(spark, "mean-scores-mart"))
    return incremental.incremental_mean_scores(
        spark, subs, _enrs(spark, tables_dir), warehouse, incremental.arrival_cutoffs(subs, 3))


def enrolment_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    enrs = _enrs(spark, tables_dir)
    bucket = F.pmod(F.xxhash64(*enrs.columns), F.lit(3))
    batches = [enrs.where(bucket == b) for b in (2, 0, 1)]
    warehouse = ParquetWarehouse(spark, fresh_dir(spark, "current-enrolments"))
    return incremental.enrolment_upsert(warehouse, batches)


def erase_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase all students who have withdrawn from everything, from copies of the tables and their marts."""
    root = fresh_dir(spark, "erasure")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    for name in erasure.STORED:
        warehouse.replace(name, tables.read_table(spark, tables_dir, name))
    refresh.refresh_marts(spark, warehouse.read("student_assessment"), warehouse.read("student_info"),
                          warehouse, f"{root}/handoff")
    return erasure.erase_students(warehouse, erasure.withdrawn_everywhere(_enrs(spark, tables_dir)), f"{root}/handoff")


def partitioned_submission_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "submission-store") + "/submissions"
    incremental.write_date_partitions(_subs(spark, tables_dir), path)
    return incremental.partition_row_counts(spark, path)


# Streaming jobs: the table is read as a stream of its files in arrival order.

def _stream(spark, tables_dir, name="student_assessment"):
    schema = tables.read_table(spark, tables_dir, name).schema
    return stream_common.table_stream(spark, tables.table_path(tables_dir, name), schema)


def stream_late_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-late-alerts")
    return stream_jobs.late_alerts(_stream(spark, tables_dir), f"{root}/alerts",
                                   f"{root}/checkpoint")


def stream_dedupe_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-dedupe")
    return stream_jobs.dedupe(_stream(spark, tables_dir), f"{root}/deduped",
                              f"{root}/checkpoint")


def stream_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-mean-scores")
    return stream_jobs.mean_scores(_stream(spark, tables_dir), _enrs(spark, tables_dir),
                                   f"{root}/result", f"{root}/checkpoint")


def stream_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-pass-rates")
    return stream_jobs.pass_rates(_stream(spark, tables_dir), _enrs(spark, tables_dir),
                                  f"{root}/result", f"{root}/checkpoint")


def stream_first_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-first-pass")
    return stream_jobs.first_pass(_stream(spark, tables_dir), f"{root}/result",
                                  f"{root}/checkpoint")


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-hourly")
    return stream_jobs.hourly_activity(_stream(spark, tables_dir), f"{root}/result",
                                       f"{root}/checkpoint")


def stream_hourly_activity_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-hourly-watermarked")
    return stream_jobs.hourly_activity_watermarked(_stream(spark, tables_dir),
                                                   f"{root}/result", f"{root}/checkpoint")


def stream_archive_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-landing")
    return stream_archives.land_stream(_stream(spark, tables_dir, "bundles"),
                                       f"{root}/landing",
                                       ParquetWarehouse(spark, f"{root}/warehouse"),
                                       f"{root}/checkpoint")


# Models

def rasch_item_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rasch.item_difficulty(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                 fresh_dir(spark, "rasch"))


def final_result_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, _ = models.final_result_model(
        _subs(spark, tables_dir), _cat(spark, tables_dir), _enrs(spark, tables_dir),
        fresh_dir(spark, "final-result-model"))
    return predictions


def withdrawal_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, _ = models.withdrawal_risk_model(
        _subs(spark, tables_dir), _cat(spark, tables_dir), _enrs(spark, tables_dir),
        fresh_dir(spark, "withdrawal-model"))
    return scores


def student_score_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.score_clusters(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                 model_dir=fresh_dir(spark, "score-clusters"))


# Further reports

def resubmission_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.resubmission_gain(_subs(spark, tables_dir))


def assessment_discrimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.assessment_discrimination(_subs(spark, tables_dir),
                                                   _cat(spark, tables_dir))


def withdrawal_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.withdrawal_timeline(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                       tables.courses(spark, tables_dir), _enrs(spark, tables_dir))


def assessment_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.assessment_timeliness(_subs(spark, tables_dir), _cat(spark, tables_dir),
                                         tables.courses(spark, tables_dir))


def cohort_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progression.cohort_progression(_enrs(spark, tables_dir), tables.past_enrolments(spark, tables_dir))


def missed_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deadlines.missed_assessments(_enrs(spark, tables_dir), _cat(spark, tables_dir),
                                        tables.courses(spark, tables_dir), _subs(spark, tables_dir))


def deadline_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deadlines.deadline_clashes(_enrs(spark, tables_dir), _cat(spark, tables_dir),
                                      tables.courses(spark, tables_dir))


def refresh_change_report(spark: SparkSession, tables_dir: str,
                          earlier: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Compare the marts as of the submissions loaded before ``earlier`` with those of all submissions."""
    enrs, subs = _enrs(spark, tables_dir), _subs(spark, tables_dir)
    before = subs.where(F.col("loaded_at") < F.lit(earlier))
    return changes.report_changes(spark, {
        "mean_scores": (marts.mean_scores(before, enrs), marts.mean_scores(subs, enrs), marts.ENROLMENT_KEY),
        "pass_rates": (marts.pass_rates(before, enrs), marts.pass_rates(subs, enrs), marts.PRESENTATION),
        "difficulty_ratings": (marts.difficulty_ratings(before), marts.difficulty_ratings(subs), ["id_assessment"]),
    }, fresh_dir(spark, "mart-changes"))


def export_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and inferred types of every enrolment and submission file in the export archives."""
    return export_schema.export_schema(tables.bundles(spark, tables_dir))


def research_release(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Publish current enrolments and their submissions under pseudonyms, without small groups.

    Pass a ``secret`` to keep pseudonyms the same from one release to the next.
    """
    return release.publish(
        spark, cohorts.latest_enrolments(_enrs(spark, tables_dir)), _subs(spark, tables_dir),
        tables.assessments(spark, tables_dir), tables.courses(spark, tables_dir),
        secret or secrets.token_bytes(32), fresh_dir(spark, "research-release"), fresh_dir(spark, "release-private"))


def attainment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success of each age band and region against what their presentations lead one to expect."""
    return attainment.attainment_gaps(cohorts.latest_enrolments(_enrs(spark, tables_dir)))


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged region and age band per student, with the submissions made in each."""
    warehouse = ParquetWarehouse(spark, f"{fresh_dir(spark, 'student-history')}/warehouse")
    return periods.build_student_history(_enrs(spark, tables_dir), _subs(spark, tables_dir), warehouse)


def monthly_mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and changed rows of the three marts as of the start of every month."""
    root = fresh_dir(spark, "mart-history")
    return mart_history.backfill_marts(spark, _subs(spark, tables_dir), _enrs(spark, tables_dir),
                                       ParquetWarehouse(spark, f"{root}/warehouse"), f"{root}/student-sums")


def repair_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments with their repaired module and presentation codes."""
    root = fresh_dir(spark, "enrolment-repair")
    return repairs.repair_enrolments(
        spark, _enrs(spark, tables_dir), tables.courses(spark, tables_dir), tables.assessments(spark, tables_dir),
        _subs(spark, tables_dir), ParquetWarehouse(spark, f"{root}/warehouse"), f"{root}/judged")


def import_archive_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines rejected, repeated and loaded per archive, after loading all archives."""
    root = fresh_dir(spark, "archive-backlog")
    return backlog.import_backlog(spark, tables.bundles(spark, tables_dir), ParquetWarehouse(spark, f"{root}/warehouse"),
                                  f"{root}/work")


def weekly_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each enrolled student at the end of each week, and whether they withdrew soon after."""
    return risk_features.weekly_risk_features(_enrs(spark, tables_dir), tables.courses(spark, tables_dir),
                                              _cat(spark, tables_dir), _subs(spark, tables_dir))


def estimated_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated mark for every enrolled student and assessment of their presentation."""
    warehouse = ParquetWarehouse(spark, f"{fresh_dir(spark, 'estimated-marks')}/warehouse")
    return estimates.estimated_marks(_enrs(spark, tables_dir), _cat(spark, tables_dir), _subs(spark, tables_dir), warehouse)
