"""Warehouse tables with atomic replacement and merges by key.

``ParquetWarehouse`` keeps each table under ``<root>/<table>/``. Rows lie in folders with
names of their own, and a small version file (``v000000000007``) lists the folders that make
up the table. A writer first writes all rows and then creates the next version file, which only
one writer can do, so a reader sees the rows of one writer and never a mix, and a write that
fails before leaves the earlier rows current.

A merge by key keeps the table in buckets. Only the buckets that hold a changed key are written
again; the new version goes on using the files of all others.

``JdbcWarehouse`` replaces tables of a database: rows go in parallel to a staging table, then
one transaction deletes the target's rows and inserts the staged ones.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremart.sources import fs

_VERSION = re.compile(r"^v(\d{12})$")
_BUCKET = "_bucket"


class TableChanged(RuntimeError):
    """Another writer committed a version after the one that a merge started from."""


class ParquetWarehouse:
    """Tables as committed versions of Parquet folders under one root folder.

    ``buckets`` is the number of parts of a table that is first written by ``merge``; about one
    for each 256 MB of the table is a good number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._made: dict[str, list[str]] = {}

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> int | None:
        """The newest version number, or None if the table is missing."""
        found = [int(m.group(1)) for m in map(_VERSION.match, fs.list_names(self.spark, self._table_dir(name))) if m]
        return max(found, default=None)

    def _manifest(self, name: str, version: int | None) -> dict:
        """What a version holds: schema, parts (folders by bucket), keys, buckets and note."""
        if version is None:
            raise LookupError(f"table {name!r} does not exist under {self.root}")
        return json.loads(fs.read_text(self.spark, f"{self._table_dir(name)}/v{version:012d}"))

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def ensure_table(self, name: str, schema: StructType, max_length: dict[str, int] | None = None) -> None:
        """Create the table with no rows if it is missing; leave an existing one alone.

        ``max_length`` limits texts in warehouses whose columns have a length; Parquet has none.
        """
        if not self.exists(name):
            try:
                self._commit(name, {"schema": schema.jsonValue(), "parts": {}}, after=None)
            except TableChanged:
                pass  # another writer has made it

    def _write(self, name: str, df: DataFrame, bucket: Column | None = None) -> str:
        """Write ``df`` to a new folder of the table, in a subfolder for each bucket if there are any."""
        folder = f"rows-{uuid.uuid4().hex}"
        self._made.setdefault(name, []).append(folder)
        path = f"{self._table_dir(name)}/{folder}"
        if bucket is None:
            df.write.parquet(path)
        else:  # adaptive execution splits large buckets and joins small ones
            df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        return folder

    def _commit(self, name: str, manifest: dict, after: int | None) -> int:
        """Make ``manifest`` the version after ``after``; fails if there is one already."""
        version = (after or 0) + 1
        try:
            fs.touch(self.spark, f"{self._table_dir(name)}/v{version:012d}", json.dumps(manifest))
        except FileExistsError:
            raise TableChanged(f"{name}: version {version} was committed by another writer") from None
        return version

    def replace(self, name: str, df: DataFrame, note: str | None = None) -> int:
        """Make ``df`` the table's rows in one atomic switch; return the version number.

        Of two writers at a time, the later one wins with all of its rows. ``note`` is stored
        with the version (for example, how far an incremental job has merged).
        """
        manifest = {"schema": df.schema.jsonValue(), "parts": {"all": self._write(name, df)}, "note": note}
        while True:
            try:
                return self._commit(name, manifest, after=self.current_version(name))
            except TableChanged:
                continue

    def replace_parts(self, name: str, df: DataFrame, part: Column, values: list[str]) -> int:
        """Make ``df`` all that the table holds in the parts ``values``, and leave its other parts alone.

        ``part`` gives a row's part as text; a table is always written with the same one. Of two
        writers at a time, the later one wins in the parts that both replace, with all of its rows.
        """
        folder = self._write(name, df, part)
        written = {entry.split("=")[1]: f"{folder}/{entry}"
                   for entry in fs.list_names(self.spark, f"{self._table_dir(name)}/{folder}") if entry.startswith(f"{_BUCKET}=")}
        if not written.keys() <= set(values):
            raise ValueError(f"{name}: rows lie outside the parts to replace")
        while True:
            after = self.current_version(name)
            parts = self._manifest(name, after)["parts"] if after else {}
            kept = {value: path for value, path in parts.items() if value not in values}
            try:
                return self._commit(name, {"schema": df.schema.jsonValue(), "parts": kept | written}, after)
            except TableChanged:
                continue

    def merge(self, name: str, changes: DataFrame, keys: list[str],
              combine: Callable[[DataFrame | None, DataFrame], DataFrame],
              note: str | None = None, after: int | None = None) -> int:
        """Update the rows whose ``keys`` share a bucket with a row of ``changes``; return the version number.

        ``combine(rows, changes)`` gets the rows now in those buckets (None in a new table) and
        returns what they shall hold; it must not move a row to another key. Folders of other
        buckets stay as they are. ``after`` is the version that the caller has read (default:
        the current one); ``TableChanged`` is raised if another writer has gone on from it.
        """
        after = self.current_version(name) if after is None else after
        old = self._manifest(name, after) if after else {"parts": {}}
        bucketed = old.get("keys") == keys
        n = old["buckets"] if bucketed else self.buckets
        bucket = F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")
        staged = self._write(name, changes)
        delta = self.spark.read.schema(changes.schema).parquet(f"{self._table_dir(name)}/{staged}")
        hit = {str(r[0]) for r in delta.select(bucket).distinct().collect()} if bucketed else set(old["parts"])
        rows = self._rows(name, old, hit) if after else None
        merged = combine(rows, delta)
        folder = self._write(name, merged, bucket)
        parts = {b: path for b, path in old["parts"].items() if b not in hit}
        for entry in fs.list_names(self.spark, f"{self._table_dir(name)}/{folder}"):
            if entry.startswith(f"{_BUCKET}="):
                parts[entry.split("=")[1]] = f"{folder}/{entry}"
        self._remove(name, staged)
        return self._commit(name, {"schema": merged.schema.jsonValue(), "parts": parts, "keys": keys,
                                   "buckets": n, "note": note}, after)

    def _rows(self, name: str, manifest: dict, buckets: set[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self._table_dir(name)}/{path}" for b, path in manifest["parts"].items() if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def note(self, name: str) -> str | None:
        """The note committed with the current version, or None."""
        version = self.current_version(name)
        return None if version is None else self._manifest(name, version).get("note")

    def read(self, name: str) -> DataFrame:
        return self._rows(name, self._manifest(name, self.current_version(name)))

    def _remove(self, name: str, folder: str) -> None:
        """Delete a folder of rows that this object has written."""
        if folder.split("/")[0] not in self._made.get(name, []):
            raise PermissionError(f"{folder} of {name} was not written by this warehouse object")
        fs.delete(self.spark, f"{self._table_dir(name)}/{folder}")

    def remove_old_rows(self, name: str) -> None:
        """Delete what this object has written and the current version no longer uses.

        Earlier versions can't be read afterwards. Folders that others wrote are left alone.
        """
        used = set(self._manifest(name, self.current_version(name))["parts"].values())
        for folder in list(self._made.get(name, [])):
            if not any(path.split("/")[0] == folder for path in used):
                self._remove(name, folder)
                self._made[name].remove(folder)
                continue
            for entry in fs.list_names(self.spark, f"{self._table_dir(name)}/{folder}"):
                if entry.startswith(f"{_BUCKET}=") and f"{folder}/{entry}" not in used:
                    self._remove(name, f"{folder}/{entry}")

    def count(self, name: str) -> int:
        return self.read(name).count()

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table: table_name and row_count; a missing table counts 0."""
        parts = []
        for name in names:
            if self.exists(name):
                counted = self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
            else:
                counted = self.spark.range(1).select(F.lit(0).cast("long").alias("row_count"))
            parts.append(counted.select(F.lit(name).alias("table_name"), "row_count"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


class JdbcWarehouse:
    """Tables in a JDBC database, replaced through a staging table in one transaction.

    ``connect`` is a zero-argument callable returning a DB-API style
    connection (with ``cursor``, ``commit``, ``rollback`` and ``close``) used
    only for the small DDL and the switch statements; rows move through
    Spark's parallel JDBC writer.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 connect, ddl_types: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.connect = connect
        self.ddl_types = ddl_types or {}

    def _execute(self, statements: list[str]) -> None:
        conn = self.connect()
        try:
            cur = conn.cursor()
            for sql in statements:
                cur.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def ensure_table(self, name: str, schema: StructType, max_length: dict[str, int] | None = None) -> None:
        """Create the table if it is missing, with texts as long as ``max_length`` says."""
        limits = {c: f"VARCHAR({n})" for c, n in (max_length or {}).items()}
        cols = ", ".join(f"{f.name} {self.ddl_types.get(f.name) or limits.get(f.name) or _sql_type(f.dataType)}"
                         for f in schema.fields)
        try:
            self._execute([f"CREATE TABLE {name} ({cols})"])
        except Exception:
            if not self._table_exists(name):
                raise

    def _table_exists(self, name: str) -> bool:
        try:
            self.read(name).limit(0).collect()
            return True
        except Exception:
            return False

    def replace(self, name: str, df: DataFrame) -> None:
        """Stage ``df`` in parallel, then swap the rows in one transaction.

        A failure while staging leaves the target untouched; a failure in the
        swap rolls it back. The staging table is dropped either way.
        """
        staging = f"{name}_stage_{uuid.uuid4().hex[:8]}"
        cols = ", ".join(df.columns)
        try:
            df.write.mode("errorifexists").jdbc(self.url, staging, properties=self.properties)
            self._execute([f"DELETE FROM {name}",
                           f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {staging}"])
        finally:
            try:
                self._execute([f"DROP TABLE {staging}"])
            except Exception:
                pass

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self.properties)

    def count(self, name: str) -> int:
        df = (self.spark.read.format("jdbc").options(**self.properties)
              .option("url", self.url).option("query", f"SELECT COUNT(*) AS n FROM {name}")
              .load())
        return int(df.first()[0])

    def row_counts(self, names: list[str]) -> DataFrame:
        rows = [(n, self.count(n)) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")


def _sql_type(dtype) -> str:
    simple = dtype.simpleString()
    return {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION",
            "string": "VARCHAR(255)", "boolean": "BOOLEAN", "timestamp": "TIMESTAMP",
            "date": "DATE"}.get(simple, simple.upper())
