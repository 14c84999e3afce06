"""Loading mart results into warehouse tables through a CSV hand-off.

A load exports the result as a headed CSV folder, reads it back as text,
drops rows missing a required field, converts text to the table's types and
replaces the table's rows in one atomic switch. Conversion is strict: a
non-numeric value, a count outside the 32-bit range or an over-long code
raises inside the write, so nothing is committed and the table keeps its
earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from scoremart.schemas import MartSpec
from scoremart.sources.csv_handoff import export_csv, read_csv_text

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def require_fields(df: DataFrame, fields) -> DataFrame:
    """Keep rows whose required fields are neither NULL nor the empty string."""
    cond = F.lit(True)
    for name in fields:
        c = F.col(name)
        cond = cond & c.isNotNull() & (c.cast("string") != F.lit(""))
    return df.where(cond)


def _empty_to_null(text: Column) -> Column:
    return F.when(text.isNull() | (text == F.lit("")), F.lit(None).cast("string")).otherwise(text)


def convert_text(name: str, dtype, max_length: int | None = None,
                 strict: bool = True) -> Column:
    """Text column to the warehouse type.

    Numbers: an empty field becomes NULL; anything else must convert, or the
    row fails (``strict``) or becomes NULL. Strings: NULL becomes '' and a
    value longer than ``max_length`` fails the row.
    """
    text = F.col(name).cast("string")
    if isinstance(dtype, StringType):
        out = F.coalesce(text, F.lit(""))
        if max_length is not None:
            too_long = F.length(out) > F.lit(max_length)
            if strict:
                out = F.when(too_long, F.raise_error(
                    F.concat(F.lit(f"{name} longer than {max_length}: "), out))).otherwise(out)
            else:
                out = F.when(too_long, F.lit(None).cast("string")).otherwise(out)
        return out.alias(name)
    value = _empty_to_null(F.trim(text))
    if isinstance(dtype, (IntegerType, LongType)):
        converted = F.when(value.rlike(_INTEGER), value.try_cast(dtype))
    else:
        converted = value.try_cast(DoubleType()).cast(dtype)
    if strict:
        converted = F.when(value.isNull(), F.lit(None).cast(dtype)).otherwise(
            F.coalesce(converted, F.raise_error(
                F.concat(F.lit(f"{name} is not a valid {dtype.simpleString()}: "), value))
                .cast(dtype)))
    return converted.alias(name)


def to_table_layout(text_rows: DataFrame, spec: MartSpec, strict: bool = True) -> DataFrame:
    """Convert text rows to ``spec``'s stored layout, column by column in table order."""
    return text_rows.select(*[
        convert_text(f.name, f.dataType, spec.max_length.get(f.name), strict)
        for f in spec.schema.fields])


def load_through_handoff(spark: SparkSession, result: DataFrame, spec: MartSpec,
                         warehouse, handoff_dir: str) -> DataFrame:
    """Export ``result`` to ``handoff_dir``, then replace ``spec.table`` with its rows.

    Returns the table as it stands after the load.
    """
    export_csv(result.select(*spec.columns), handoff_dir)
    text_rows = read_csv_text(spark, handoff_dir, spec.columns)
    typed = to_table_layout(require_fields(text_rows, spec.required), spec)
    warehouse.ensure_table(spec.table, spec.schema, spec.max_length)
    warehouse.replace(spec.table, typed)
    return warehouse.read(spec.table)


def typed_load_rows(text_rows: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Report how enrolment hand-off text rows would convert to the warehouse layout.

    Keeps rows with non-empty ``id_student`` text. ``id_student`` becomes a
    64-bit integer when it is, apart from outer blanks, an optional sign and digits that fit; codes
    become '' when NULL. A row whose id does not convert, or whose code is
    longer than 10 characters, is reported as 'rejected' with a NULL id.
    """
    key_cols = key_cols or []
    kept = text_rows.where(F.col("id_student").isNotNull() & (F.col("id_student") != ""))
    sid_text = F.trim("id_student")
    sid = F.when(sid_text.rlike(r"^[+-]?[0-9]+$"), sid_text.try_cast("bigint"))
    module = F.coalesce(F.col("code_module"), F.lit(""))
    pres = F.coalesce(F.col("code_presentation"), F.lit(""))
    ok = sid.isNotNull() & (F.length(module) <= 10) & (F.length(pres) <= 10)
    return kept.select(
        *key_cols,
        F.when(ok, sid).alias("id_student"),
        module.alias("code_module"),
        pres.alias("code_presentation"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"))


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: its name and row count (0 when empty)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The audit of the five source tables, as plain SQL for cross-checks.
SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("course_info", "assessment_info", "student_info", "student_assessment",
                 "bundles"))
