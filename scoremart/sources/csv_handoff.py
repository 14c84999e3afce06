"""Headed CSV hand-off folders.

A result is exported as a folder of headed CSV part files written in
parallel by the tasks, and read back by header name with every field as
text. The dialect keeps values intact through the round trip: quotes are
escaped by doubling, outer blanks are not trimmed, a NULL is an empty field
and an empty string is a quoted empty field. Reading uses ``multiLine`` so
quoted line breaks survive; each part file is still read by its own task.
"""

from __future__ import annotations

import csv

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.sources import fs

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier output.

    An empty result still writes a readable folder with a header-only part.
    ``single_file`` funnels the rows through one task and is meant only for
    small results.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV hand-off folder; every column is a string.

    ``columns`` are the hand-off's columns in the order they were written;
    Spark checks each file's header against them instead of spending a job
    to discover the header. A folder whose files hold no header at all (a
    zero-byte export) reads as no rows.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    parts = [n for n in fs.list_names(spark, path)
             if not n.startswith(("_", ".")) and n.endswith(".csv")]
    if not parts:
        return spark.createDataFrame([], schema)
    df = (spark.read.options(**READ_OPTIONS).option("enforceSchema", "false")
          .schema(schema).csv(path))
    return df.select(*[F.col(f"`{c}`") for c in columns])


def split_fields(line: str) -> list[str]:
    """The fields of one CSV line; a quote that never closes reaches to the end of the line."""
    if '"' not in line:
        return line.split(",") if line else []
    if "\r" in line:  # the csv module takes it for a line end, so another character stands in
        other = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in line)
        return [f.replace(other, "\r") for f in split_fields(line.replace("\r", other))]
    csv.field_size_limit(2**31 - 1)
    return next(csv.reader([line]), [])


def _text(line: bytes) -> str:
    return line.decode("utf-8", errors="replace").rstrip("\r")


def _data_lines(batches):
    """The fields of every line but each file's first; lines come in the order of the file."""
    at = None
    for pdf in batches:
        fields = []
        for place, line in zip(zip(pdf["file"], pdf["start"]), pdf["line"]):
            if place == at or place[1]:
                fields.append(split_fields(_text(line)))
            at = place
        yield pd.DataFrame({"fields": [f for f in fields if f]})


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV file, or files with the same header, by column name; every value is text.

    Only ``\\n`` ends a line, and each line is parsed by itself: a stray quote, a bare carriage
    return or a byte that is not UTF-8 costs no row. Large files are split among tasks. An
    empty or missing field is NULL, and fields beyond the header's last column are ignored.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"))
    first = lines.where("start = 0").first()
    header = [] if first is None else [h.strip() for h in split_fields(_text(bytes(first.line)).removeprefix("\ufeff"))]
    places = {name: at for at, name in reversed(list(enumerate(header)))}
    rows = lines.mapInPandas(_data_lines, "fields array<string>")
    return rows.select(*[F.nullif(F.get("fields", F.lit(at)), F.lit("")).alias(name) for name, at in sorted(
        places.items(), key=lambda place: place[1])])


INTEGER, DECIMAL = r"\A[+-]?[0-9]+\z", r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_integer(value: F.Column) -> F.Column:
    """Whether text is a whole number of at most 64 bits."""
    return value.rlike(INTEGER) & value.try_cast("bigint").isNotNull()


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV file by header with types told from all of its values.

    A column is int or bigint if all its values are whole numbers, double if all are numbers,
    and else text, so a single '?' makes it text. This costs one more pass over the file; jobs that
    know their columns read text with ``read_csv_by_header`` and convert each column by name.
    """
    rows = read_csv_by_header(spark, path)
    if not rows.columns:
        return rows
    value = lambda c: F.col(f"`{c}`")
    found = rows.agg(*[x for c in rows.columns for x in (
        F.count(value(c)), F.count_if(is_integer(value(c))), F.count_if(value(c).rlike(DECIMAL)),
        F.max(F.abs(value(c).try_cast("decimal(20,0)"))))]).first()
    types = ["string" if not n or number < n else "double" if whole < n else "int" if most < 2**31 else "bigint"
             for n, whole, number, most in zip(found[::4], found[1::4], found[2::4], found[3::4])]
    return rows.select(*[value(c).cast(t).alias(c) for c, t in zip(rows.columns, types)])


def roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` to ``path`` and read it back as text; NULL comes back as ''."""
    export_csv(df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]), path)
    back = read_csv_text(spark, path, df.columns)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


# The enrolment hand-off read back as text, as plain SQL for cross-checks.
ENROLMENT_HANDOFF_SQL = """
SELECT coalesce(CAST(id_student AS VARCHAR), '') AS id_student,
       coalesce(code_module, '') AS code_module,
       coalesce(code_presentation, '') AS code_presentation,
       coalesce(region_name, '') AS region_name
FROM student_info
"""
