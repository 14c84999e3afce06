"""Loading a backlog of export archives: every row once, every line accounted for.

Landing keeps only the last file of each name. This load takes the enrolment and submission
files of all archives, oldest first, so rows that only an older export still holds are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.operators.joins import broadcast_if_few_rows
from scoremart.plans.refresh import refresh_marts
from scoremart.schemas import CODE_MAX_LEN
from scoremart.sources.archives import field, member_records
from scoremart.sources.csv_handoff import DECIMAL, is_integer

# Per target table: the file that feeds it, and the columns taken from that file.
FEEDS = {
    "enrolments": ("studentInfo.csv", {
        "id_student": "bigint", "code_module": "string", "code_presentation": "string",
        "region_name": "string", "age_band": "string"}),
    "submissions": ("studentAssessment.csv", {
        "id_assessment": "bigint", "id_student": "bigint", "score": "double", "date_submitted": "string"}),
}
LEDGER, QUARANTINE = "archive_ledger", "rejected_lines"
_COUNTS = ("lines", "rejected", "repeated", "loaded")
MAX_BROADCAST_ARCHIVES = 1_000_000


def _fault(columns: dict[str, str]) -> Column:
    """Why a line is rejected, or NULL. Outer spaces are no fault in numbers; an empty field is one in id_student only."""
    faults = [F.when(field("id_student").isNull(), "id_student is empty")]
    for name, kind in columns.items():
        text = F.trim(field(name))
        if kind == "bigint":
            faults.append(F.when(text.isNotNull() & ~is_integer(text), f"{name} is not a 64-bit integer"))
        elif kind == "double":
            faults.append(F.when(~text.rlike(DECIMAL), f"{name} is not a number"))
        elif name.startswith("code_"):
            faults.append(F.when(F.length(field(name)) > CODE_MAX_LEN, f"{name} is longer than {CODE_MAX_LEN} characters"))
    return F.coalesce(*faults)


def _parsed(bundles: DataFrame, path: str) -> DataFrame:
    """The data lines of all feeding files with ``bundle_id``, ``archive_path`` and ``received_at``, written once to ``path``."""
    # Lines carry the archive's id in place of its path, since two archives may have come by one path.
    by_id = bundles.select(F.col("bundle_id").cast("string").alias("archive_path"), "payload")
    lines = member_records(by_id, tuple(file for file, _ in FEEDS.values()), ())
    lines = lines.select(F.col("archive_path").cast("bigint").alias("bundle_id"), "member", "header", "fields", "raw")
    archives = broadcast_if_few_rows(bundles.select("bundle_id", "archive_path", "received_at"), MAX_BROADCAST_ARCHIVES)
    lines.join(archives, "bundle_id").write.parquet(path)
    return bundles.sparkSession.read.parquet(path)


def _first_seen(accepted: DataFrame, columns: list[str], stored: DataFrame | None) -> DataFrame:
    """Each distinct row of ``accepted`` that is not ``stored`` yet, with the earliest archive that holds it.

    One aggregation by all columns, so a row repeated in every archive is a single row per task.
    """
    rows = accepted.select(*columns, F.struct("received_at", "bundle_id").alias("archive"))
    if stored is not None:
        known = stored.select(*columns, F.lit(None).cast(rows.schema["archive"].dataType).alias("archive"))
        rows = rows.union(known)
    # A row that is stored has no archive here.
    seen = rows.groupBy(*columns).agg(F.min("archive").alias("archive"), F.max(F.col("archive").isNull()).alias("known"))
    return seen.where(~F.col("known")).select(*columns, "archive.bundle_id")


def _load(lines: DataFrame, table: str, warehouse, load: int) -> tuple[DataFrame, DataFrame]:
    """Add the new rows of one table; return its rejected lines and its counts per archive."""
    file, columns = FEEDS[table]
    judged = lines.where(F.substring_index("member", "/", -1) == file).withColumn("reason", _fault(columns))
    accepted = judged.where("reason IS NULL").select("received_at", "bundle_id", *(
        (field(name) if kind == "string" else F.trim(field(name)).try_cast(kind)).alias(name)
        for name, kind in columns.items()))
    stored = warehouse.read(table).where(F.col("load") != load) if warehouse.exists(table) else None
    rows = _first_seen(accepted, list(columns), stored).withColumn("load", F.lit(load))
    warehouse.replace_parts(table, rows, F.lit(str(load)), [str(load)])
    loaded = (warehouse.read(table).where(F.col("load") == load)
              .groupBy("bundle_id").agg(F.count("*").alias("loaded")))
    counts = judged.groupBy("bundle_id").agg(F.count("*").alias("lines"), F.count("reason").alias("rejected"))
    return (judged.where("reason IS NOT NULL").select("bundle_id", "archive_path", "member", "raw", "reason"),
            counts.join(loaded, "bundle_id", "left").withColumn("table_name", F.lit(table)))


def import_backlog(spark: SparkSession, bundles: DataFrame, warehouse, work_dir: str) -> DataFrame:
    """Load all archives that the warehouse does not have yet, refresh the marts and return the ledger.

    The tables ``enrolments`` and ``submissions`` get every accepted row once, with the archive
    that first held it; ``rejected_lines`` gets the others with their text and a reason. The
    ledger has a row per archive and table: lines = rejected + repeated + loaded.

    A load has a number, and its rows form a part of each table. The ledger is written last: a
    run that stops before is repeated under the same number and replaces the parts that the
    stopped one wrote, and archives in the ledger are never read again. Run one load at a time.
    ``work_dir`` is a new folder for this run.
    """
    if warehouse.exists(LEDGER):
        bundles = bundles.join(warehouse.read(LEDGER).select("bundle_id").distinct(), "bundle_id", "left_anti")
        if bundles.select("bundle_id").isEmpty():
            return warehouse.read(LEDGER)
    load = (warehouse.current_version(LEDGER) or 0) + 1
    lines = _parsed(bundles, f"{work_dir}/lines")
    rejected, counts = zip(*(_load(lines, table, warehouse, load) for table in FEEDS))
    part = (F.lit(str(load)), [str(load)])
    warehouse.replace_parts(QUARANTINE, rejected[0].union(rejected[1]), *part)
    refresh_marts(spark, warehouse.read("submissions"), warehouse.read("enrolments"), warehouse, f"{work_dir}/handoff")
    every = bundles.select("bundle_id", F.explode(F.array(*map(F.lit, FEEDS))).alias("table_name"))
    ledger = (every.join(counts[0].unionByName(counts[1]), ["bundle_id", "table_name"], "left")
              .fillna(0, ["lines", "rejected", "loaded"])
              .withColumn("repeated", F.col("lines") - F.col("rejected") - F.col("loaded")))
    warehouse.replace_parts(LEDGER, ledger.select("bundle_id", "table_name", *_COUNTS), *part)
    return warehouse.read(LEDGER)
