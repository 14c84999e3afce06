"""Filesystem helpers, through the JVM and through the pyarrow fallback."""

import pytest

from scoremart import session
from scoremart.sources import fs


class SessionWithoutJvm:
    """Stands in for a session that has no local JVM (as with a remote client)."""

    @property
    def sparkContext(self):
        raise RuntimeError("no JVM in this session")


@pytest.mark.parametrize("use_jvm", [True, False])
def test_marker_files(spark, workdir, use_jvm):
    owner = spark if use_jvm else SessionWithoutJvm()
    folder = f"{workdir}/t"
    assert not fs.exists(owner, folder) and fs.list_names(owner, folder) == []
    fs.touch(owner, f"{folder}/marker", "v1")
    assert fs.is_dir(owner, folder) and not fs.is_dir(owner, f"{folder}/marker")
    assert fs.read_text(owner, f"{folder}/marker") == "v1"
    assert fs.list_names(owner, folder) == ["marker"]
    assert fs.read_text(owner, f"{folder}/missing") is None
    with pytest.raises(Exception):
        fs.touch(owner, f"{folder}/marker", "v2")


def test_paths_without_a_scheme_go_to_the_default_filesystem(spark, workdir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert fs.full_uri(spark, workdir).startswith("file:/")
    conf.set("fs.defaultFS", "hdfs://127.0.0.1:8020")  # never contacted
    try:
        assert fs.full_uri(spark, "/exports/landing") == "hdfs://127.0.0.1:8020/exports/landing"
        assert fs.full_uri(spark, "s3a://bucket/x") == "s3a://bucket/x"
    finally:
        conf.set("fs.defaultFS", before or "file:///")
    assert fs.full_uri(SessionWithoutJvm(), "/a") == "file:///a"


def test_a_local_work_folder_is_refused_on_a_cluster():
    class Settings(dict):
        def get(self, key, default=None):
            return super().get(key, default)

    class Session(SessionWithoutJvm):
        conf = Settings({"spark.sql.warehouse.dir": "/tmp/warehouse", "spark.master": "spark://head:7077"})

    with pytest.raises(RuntimeError, match="shared storage"):
        session.work_root(Session())
    Session.conf["spark.master"] = "local[2]"
    assert session.work_root(Session()) == "/tmp/warehouse/_scoremart_work"
    Session.conf |= {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs://nn/work"}
    assert session.work_root(Session()) == "hdfs://nn/work"
