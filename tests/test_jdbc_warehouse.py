"""The JDBC warehouse's statements and transaction handling, against a recording connection.

No database is started: the connection below is made up for the test and
records what it is asked to run, and Spark's JDBC writer is replaced by a
recorder.
"""

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from scoremart.sources.warehouse import JdbcWarehouse


class RecordingConnection:
    def __init__(self, log, fail_on=None):
        self.log, self.fail_on = log, fail_on

    def cursor(self):
        return self

    def execute(self, sql):
        if self.fail_on and sql.startswith(self.fail_on):
            raise RuntimeError(f"refused: {sql}")
        self.log.append(sql)

    def commit(self):
        self.log.append("COMMIT")

    def rollback(self):
        self.log.append("ROLLBACK")

    def close(self):
        pass


@pytest.fixture()
def staged(monkeypatch):
    writes = []

    def fake_jdbc(self, url, table, mode=None, properties=None):
        writes.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    return writes


def _warehouse(spark, log, fail_on=None):
    return JdbcWarehouse(spark, "jdbc:example://warehouse", {"user": "etl"},
                         lambda: RecordingConnection(log, fail_on),
                         ddl_types={"code_module": "VARCHAR(10)"})


def test_replace_swaps_in_one_transaction(spark, staged):
    log = []
    df = spark.createDataFrame([("AAA", 1)], "code_module string, n int")
    _warehouse(spark, log).replace("module_counts", df)
    stage = staged[0]
    assert stage.startswith("module_counts_stage_")
    assert log == ["DELETE FROM module_counts",
                   f"INSERT INTO module_counts (code_module, n) SELECT code_module, n FROM {stage}",
                   "COMMIT", f"DROP TABLE {stage}", "COMMIT"]


def test_failed_swap_rolls_back_and_drops_stage(spark, staged):
    log = []
    df = spark.createDataFrame([("AAA", 1)], "code_module string, n int")
    with pytest.raises(RuntimeError):
        _warehouse(spark, log, fail_on="INSERT").replace("module_counts", df)
    assert log[:2] == ["DELETE FROM module_counts", "ROLLBACK"]
    assert log[2].startswith("DROP TABLE module_counts_stage_")


def test_failed_staging_leaves_target_alone(spark, monkeypatch):
    log = []

    def failing_jdbc(self, url, table, mode=None, properties=None):
        raise RuntimeError("staging failed")

    monkeypatch.setattr(DataFrameWriter, "jdbc", failing_jdbc)
    df = spark.createDataFrame([("AAA", 1)], "code_module string, n int")
    with pytest.raises(RuntimeError):
        _warehouse(spark, log).replace("module_counts", df)
    assert not any(s.startswith(("DELETE", "INSERT")) for s in log)


def test_ensure_table_ddl(spark):
    log = []
    schema = StructType([StructField("code_module", StringType()),
                         StructField("n", IntegerType())])
    _warehouse(spark, log).ensure_table("module_counts", schema)
    assert log == ["CREATE TABLE module_counts (code_module VARCHAR(10), n INTEGER)", "COMMIT"]
