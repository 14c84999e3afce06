"""Mixtures reach their targets and lose no document, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from scoremart.llm import mixing

def words():
    return F.regexp_count("text", F.lit("w|x|y"))


@pytest.fixture(scope="module")
def docs(spark):
    """One very long text beside many short ones, texts without words, a null source, and columns that clash."""
    rows = [(-1, "w " * 100_000, "long")] + [(i, "w " * 100, "long") for i in range(1000)]
    rows += [(2000 + i, "w " * (1 + i % 40), "short") for i in range(900)] + [(3000 + i, "w " * 50, None) for i in range(500)]
    rows += [(4000, None, "long"), (4001, "", "silent"), (4002, " ", "silent"), (None, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumns({c: F.lit("mine") for c in ("target", "size", "draws", "draw", "shard", "luck")})


@pytest.mark.parametrize("seed", range(4))
def test_every_source_reaches_its_target(docs, seed):
    planned = mixing.plan_mixture(docs, words(), mixing.cycled_weights(), block_size=5000, seed=seed).cache()
    rows = planned.select("doc_id", "source", "size", "source_size", "target", F.size("draws").alias("n")).collect()
    assert len(rows) == docs.count() and max(r.n for r in rows) <= 2
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in {r.source for r in rows}}
    names = ["long", "short", "silent", None]
    wanted = dict(zip(names, mixing.targets([sizes[s] for s in names], [5, 2, 1, 5], 1.5, 2)))
    for s in names:
        mine = [r for r in rows if r.source == s]
        assert {(r.source_size, r.target) for r in mine} == {(sizes[s], wanted[s])}
        assert wanted[s] - 101 <= sum(r.size * r.n for r in mine) <= wanted[s]
    again = mixing.plan_mixture(docs, words(), mixing.cycled_weights(), block_size=5000, seed=seed)
    assert again.select("doc_id", "draws").exceptAll(planned.select("doc_id", "draws")).isEmpty()
    shares = {r.source: r for r in mixing.source_shares(planned).collect()}
    assert all(abs(r.target_share - r.taken_share) < 0.01 for r in shares.values())


def test_whole_sources_lose_no_document(spark, docs):
    mixed = mixing.mix(docs, words(), mixing.cycled_weights(), least=1.0, block_size=5000)
    assert mixed.columns == docs.columns and docs.exceptAll(mixed).isEmpty()
    assert mixed.distinct().count() == docs.distinct().count() and mixed.where("target <> 'mine'").isEmpty()
    assert mixing.mix(docs.limit(0), words(), mixing.cycled_weights()).count() == 0
    two = spark.createDataFrame([(1, "", "a"), (2, "x y", "a")], "doc_id long, text string, source string")
    assert mixing.mix(two, words(), mixing.cycled_weights(), least=1.0, block_size=1).distinct().count() == 2
