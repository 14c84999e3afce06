"""Erased students are gone from every stored file, also after a run that was stopped."""

import glob

import pyarrow.parquet as pq
import pytest

from scoremart import tables
from scoremart.plans import erasure, refresh
from scoremart.sources.warehouse import ParquetWarehouse


def ids_in_files(root):
    """Every student id in any file under ``root``, whatever version or hand-off it belongs to."""
    found = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True, include_hidden=True):
        table = pq.ParquetFile(path).read()
        found |= set(table["id_student"].to_pylist()) if "id_student" in table.column_names else set()
    for path in glob.glob(f"{root}/**/student_mean_scores/*.csv", recursive=True, include_hidden=True):
        with open(path) as lines:
            found |= {int(line.split(",")[0]) for line in list(lines)[1:]}
    return found


@pytest.fixture()
def stored(spark, data_root, workdir):
    warehouse = ParquetWarehouse(spark, f"{workdir}/warehouse", buckets=4)
    for name in erasure.STORED:
        warehouse.replace(name, tables.read_table(spark, f"{data_root}/odd", name))
    refresh.refresh_marts(spark, warehouse.read("student_assessment"), warehouse.read("student_info"), warehouse, f"{workdir}/handoff")
    requests = erasure.withdrawn_everywhere(warehouse.read("student_info")).collect()
    return warehouse, spark.createDataFrame(requests, "id_student bigint"), {r.id_student for r in requests}


def test_files_of_another_process_are_reported(spark, workdir, stored):
    warehouse, requests, gone = stored
    other = ParquetWarehouse(spark, warehouse.root)  # did not write the tables, so it may not delete them
    with pytest.raises(erasure.StudentsLeft, match="rows-"):
        erasure.erase_students(other, requests, f"{workdir}/handoff")
    assert gone & ids_in_files(workdir)


def test_the_search_moves_no_file_names_with_the_rows(spark, workdir):
    warehouse = ParquetWarehouse(spark, f"{workdir}/warehouse")
    for name in (*erasure.STORED, "student_mean_scores"):
        warehouse.replace(name, spark.createDataFrame([(1,), (1,), (2,)], "id_student long"))
    left = erasure.students_left(warehouse, f"{workdir}/handoff", spark.createDataFrame([(1,)], "id_student long"))
    found = left.collect()
    assert sum(r.rows for r in found) == 8 and all("/warehouse/" in r.file for r in found)
    searched = left._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")[1]
    assert "input_file_name() AS" not in searched
