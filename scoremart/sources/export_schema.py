"""The columns that export archives hold, with types told from their values.

Run it on newly received archives before a refresh: a renamed, moved or retyped
column shows up here instead of as missing marks later.
"""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.sources.archives import open_archives
from scoremart.sources.csv_handoff import DECIMAL, is_integer, split_fields

EXPORT_FILES = ("studentInfo.csv", "studentAssessment.csv")
BATCH_CHARS = 8 << 20

_COLUMNS = ["archive_path", "member", "is_header", "fields"]


def _lines_of(file_names: tuple[str, ...]):
    def read(batches):
        rows, chars = [], 0
        for path, archive in open_archives(batches):
            for info in archive.infolist():
                if info.filename.rsplit("/", 1)[-1] not in file_names or not info.file_size:
                    continue
                with archive.open(info) as stream:
                    lines = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="\n")
                    for number, line in enumerate(lines):
                        line = line.rstrip("\r\n")
                        if line or not number:
                            rows.append((path, info.filename, not number, split_fields(line)))
                            chars += len(line) + 100
                        if chars >= BATCH_CHARS:
                            yield pd.DataFrame(rows, columns=_COLUMNS)
                            rows, chars = [], 0
        yield pd.DataFrame(rows, columns=_COLUMNS)
    return read


def export_schema(bundles: DataFrame, file_names: tuple[str, ...] = EXPORT_FILES) -> DataFrame:
    """One row per column of every non-empty archive member with one of the base names ``file_names``.

    ``inferred_type`` is 'integer' if all values fit 64 bits, else 'decimal' if all are
    decimal numbers, else 'text'; a column without values is 'text'. Empty and missing
    fields are counted in ``empty_values`` and have no say in the type. A value with
    blanks around it is text. Fields beyond the header's last column are ignored.
    """
    lines = bundles.select("archive_path", "payload").mapInPandas(
        _lines_of(file_names), "archive_path string, member string, is_header boolean, fields array<string>")
    value = F.nullif(F.col("value"), F.lit(""))
    counted = (lines.select("archive_path", "member", "is_header", F.posexplode("fields").alias("at", "value"))
               .groupBy("archive_path", "member", "at")
               .agg(F.max(F.when(F.col("is_header"), F.col("value"))).alias("column_name"),
                    F.count_if(~F.col("is_header")).alias("lines"),
                    F.count(F.when(~F.col("is_header"), value)).alias("values"),
                    F.count_if(~F.col("is_header") & is_integer(value)).alias("integers"),
                    F.count_if(~F.col("is_header") & value.rlike(DECIMAL)).alias("decimals"))
               # Every line has a first field.
               .withColumn("data_lines", F.max("lines").over(Window.partitionBy("archive_path", "member")))
               .where("column_name is not null"))
    kind = (F.when(F.col("values") == 0, "text").when(F.col("integers") == F.col("values"), "integer")
            .when(F.col("decimals") == F.col("values"), "decimal").otherwise("text"))
    return counted.select(
        "archive_path", "member", (F.col("at") + 1).alias("position"), "column_name",
        kind.alias("inferred_type"), "data_lines", (F.col("data_lines") - F.col("values")).alias("empty_values"))
