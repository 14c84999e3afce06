"""Intermediate tables on the session's shared storage."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from scoremart.session import fresh_dir


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage, so a lost executor costs a reread and never a
    recomputation, and values such as generated row ids stay fixed.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as no column of ``df`` has."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def shipped(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value``; the function returned gives it inside tasks.

    A plain broadcast names the classes of its objects, so executors would need this package.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)
