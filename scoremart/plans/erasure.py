"""Erasing students on request from stored tables, marts, earlier versions and hand-off files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.plans.refresh import refresh_marts
from scoremart.schemas import MARTS, MEAN_SCORES
from scoremart.sources import fs
from scoremart.sources.csv_handoff import read_csv_text
from scoremart.sources.warehouse import ParquetWarehouse

STORED = ("student_info", "past_enrolments", "student_assessment")
PROGRESS = "erasure_progress"


class StudentsLeft(RuntimeError):
    """A requested student is still in a stored file."""


def withdrawn_everywhere(enrolments: DataFrame) -> DataFrame:
    """(id_student) of students who have unregistered from every enrolment they ever had."""
    return (enrolments.where("id_student is not null").groupBy("id_student")
            .agg(F.count_if(F.col("unregistered_at").isNull()).alias("open")).where("open = 0").select("id_student"))


def _without(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return rows.join(requests, "id_student", "left_anti").select(*rows.columns)


def _counts_before(warehouse: ParquetWarehouse, names: list[str]) -> DataFrame:
    """Row counts from before the job began, also if it was stopped in the meantime."""
    if warehouse.note(PROGRESS) != "begun":
        warehouse.replace(PROGRESS, warehouse.row_counts(names), note="begun")
    return warehouse.read(PROGRESS)


def students_left(warehouse: ParquetWarehouse, handoff_root: str, requests: DataFrame) -> DataFrame:
    """(file, rows) for every stored file, of whatever version, that holds a requested student.

    Rows go through the search with a short number for their file; only the files found get their names back.
    """
    spark = warehouse.spark
    number = F.xxhash64(F.input_file_name()).alias("number")
    found = spark.createDataFrame([], "number bigint, id_student bigint")
    names = spark.createDataFrame([], "file string")
    for name in (*STORED, MEAN_SCORES.table):
        files = (spark.read.schema("id_student bigint").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").parquet(f"{warehouse.root}/{name}"))
        found = found.union(files.select(number, "id_student"))
        names = names.union(files.select(F.input_file_name()))
    handoff = f"{handoff_root}/{MEAN_SCORES.table}"
    if fs.exists(spark, handoff):
        text = read_csv_text(spark, handoff, MEAN_SCORES.columns)
        found = found.union(text.select(number, F.col("id_student").try_cast("bigint")))
        names = names.union(text.select(F.input_file_name()))
    rows = found.join(requests, "id_student", "left_semi").groupBy("number").agg(F.count("*").alias("rows"))
    return names.distinct().join(rows, F.xxhash64("file") == F.col("number")).select("file", "rows")


def erase_students(warehouse: ParquetWarehouse, requests: DataFrame, handoff_root: str) -> DataFrame:
    """Remove all rows of the students in ``requests`` (id_student) from the six stored tables.

    The warehouse holds the tables of ``STORED`` and the three marts, which are refreshed from
    what remains. All other rows stay as they are, those without an id and repeated ones too.
    Returns table_name, rows_before and rows_after.

    Every step can be repeated, so a run that was stopped is simply started again. Earlier
    versions are deleted as far as this warehouse object wrote them, and hand-off files are
    written anew. At the end all files are searched, and ``StudentsLeft`` names those that still
    hold a requested student, such as versions that another process wrote.
    """
    spark: SparkSession = warehouse.spark
    names = [*STORED, *(m.table for m in MARTS)]
    before = _counts_before(warehouse, names).withColumnRenamed("row_count", "rows_before")
    requests = requests.select(F.col("id_student").cast("bigint").alias("id_student")).where("id_student is not null").distinct()
    for name in STORED:
        if not warehouse.read(name).join(requests, "id_student", "left_semi").isEmpty():
            warehouse.merge(name, requests, ["id_student"], _without)
    refresh_marts(spark, warehouse.read("student_assessment"), warehouse.read("student_info"), warehouse, handoff_root)
    for name in names:
        warehouse.remove_old_rows(name)
    left = students_left(warehouse, handoff_root, requests).limit(20).collect()
    if left:
        raise StudentsLeft("requested students are still in " + ", ".join(r.file for r in left))
    after = warehouse.row_counts(names).withColumnRenamed("row_count", "rows_after")
    report = before.join(after, "table_name").select("table_name", "rows_before", "rows_after")
    warehouse.replace(PROGRESS, report, note="done")
    return warehouse.read(PROGRESS)
