"""Versions, merges by bucket and several writers at a time."""

import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from scoremart.sources import fs
from scoremart.sources.warehouse import ParquetWarehouse, TableChanged


def add(rows, changes):
    both = changes if rows is None else rows.unionByName(changes)
    return both.groupBy("k").agg(F.sum("n").alias("n"))


def test_a_merge_leaves_other_buckets_alone(spark, workdir):
    warehouse = ParquetWarehouse(spark, workdir, buckets=8)
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n"))
    warehouse.merge("t", rows, ["k"], add, note="first")
    stamps = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{workdir}/t/rows-*/_bucket=*/*.parquet")}
    old = warehouse._manifest("t", 1)["parts"]
    warehouse.merge("t", rows.where("k = 7").union(spark.createDataFrame([(None, 5)], "k long, n long")), ["k"], add)
    new = warehouse._manifest("t", 2)["parts"]
    assert 1 <= sum(new[b] != old.get(b) for b in new) <= 2 and len(new) == 8
    assert all(os.stat(p).st_mtime_ns == t for p, t in stamps.items())
    result = {r.k: r.n for r in warehouse.read("t").collect()}
    assert result == {k: 1 + (k == 7) for k in range(200)} | {None: 5}
    warehouse.remove_old_rows("t")
    assert {r.k: r.n for r in warehouse.read("t").collect()} == result
    assert warehouse.note("t") is None


def test_a_table_made_whole_is_merged_too(spark, workdir):
    warehouse = ParquetWarehouse(spark, workdir, buckets=3)
    rows = spark.createDataFrame([(1, 1), (2, 2)], "k long, n long")
    warehouse.replace("t", rows)
    warehouse.merge("t", rows.limit(0), ["k"], add)
    warehouse.merge("t", rows, ["k"], lambda old, new: old.join(new, "k", "left_anti"))
    assert warehouse.count("t") == 0 and warehouse.read("t").columns == ["k", "n"]


def test_two_writers_end_with_the_rows_of_one(spark, workdir):
    def write(i):
        mine = ParquetWarehouse(spark, workdir)
        for _ in range(4):
            mine.replace("t", spark.range(50).select(F.lit(i).alias("writer")).repartition(4))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(write, range(2)))
    warehouse = ParquetWarehouse(spark, workdir)
    rows = [r.writer for r in warehouse.read("t").collect()]
    assert len(rows) == 50 and len(set(rows)) == 1 and warehouse.current_version("t") == 8


def test_a_merge_from_an_old_version_is_refused(spark, workdir):
    warehouse, rows = ParquetWarehouse(spark, workdir, buckets=2), spark.createDataFrame([(1, 1)], "k long, n long")
    seen = warehouse.merge("t", rows, ["k"], add)
    warehouse.merge("t", rows, ["k"], add)
    with pytest.raises(TableChanged):
        warehouse.merge("t", rows, ["k"], add, after=seen)
    assert warehouse.read("t").first().n == 2


def test_one_of_many_writers_creates_a_marker(spark, workdir):
    def create(i):
        try:
            fs.touch(spark, f"{workdir}/m/marker", str(i))
            return i
        except FileExistsError:
            return None

    for _ in range(5):
        workdir += "/x"
        with ThreadPoolExecutor(8) as pool:
            won = [i for i in pool.map(create, range(8)) if i is not None]
        assert len(won) == 1 and fs.read_text(spark, f"{workdir}/m/marker") == str(won[0])
        assert fs.list_names(spark, f"{workdir}/m") == ["marker"]


def test_only_own_rows_can_be_removed(spark, workdir):
    ParquetWarehouse(spark, workdir).replace("t", spark.range(3))
    other = ParquetWarehouse(spark, workdir)
    other.replace("t", spark.range(4))
    other.remove_old_rows("t")
    assert len(glob.glob(f"{workdir}/t/rows-*")) == 2
    with pytest.raises(PermissionError):
        other._remove("t", "rows-of-someone-else")
