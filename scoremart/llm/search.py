"""Ranked lexical search the other way round: documents stream through an index of the items.

The items' terms are few, the documents' many. So an inverted index over the items is
broadcast, every document's term counts run through it once, and each task keeps a bounded
heap of the best documents for every item. The heaps are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.llm.storage import shipped, stored
from scoremart.llm.terms import TermSplitter
from scoremart.llm.words import slices

INDEX_ROWS = 1_000_000  # (item, term) pairs that are indexed and broadcast at a time
CELLS = 1 << 21  # scores of some documents for all items that a task holds at a time
SPLIT_BYTES = 12 << 20


def _counted(terms: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, term) pairs in order and how often each occurs."""
    pairs, times = np.unique(owners * width + terms, return_counts=True)
    return pairs // width, pairs % width, times


def item_terms(items: DataFrame) -> DataFrame:
    """(item, term, times) for each distinct term of every row of ``items`` (item, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = TermSplitter(digits=True)
        for batch in batches:
            distinct, terms, firsts = split(batch["text"])
            owner, term, times = _counted(terms, np.repeat(np.arange(len(batch)), np.diff(firsts)), len(distinct) or 1)
            yield pa.RecordBatch.from_arrays(
                [batch["item"].take(pa.array(owner)), distinct.take(pa.array(term)), pa.array(times)], names=["item", "term", "times"])

    return items.select("item", "text").mapInArrow(count, "item bigint, term string, times bigint")


class ItemIndex:
    """For each term of a block of items, the items that hold it and how often."""

    def __init__(self, rows: pa.Table):
        terms = rows["term"].combine_chunks().dictionary_encode()
        self.terms = terms.dictionary
        self.items, owner = np.unique(rows["item"].to_numpy(), return_inverse=True)
        order = np.argsort(terms.indices.to_numpy(), kind="stable")
        self.item, self.times = owner[order], rows["times"].to_numpy()[order]
        self.starts = np.searchsorted(terms.indices.to_numpy()[order], np.arange(len(self.terms) + 1))
        self.weights = np.zeros(len(self.terms), np.int64)

    def weigh(self, n_docs: int, doc_counts: dict[int, int]) -> None:
        """Set the weight of each term from the number of documents that hold it."""
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_counts.get(i, 0) + 1)))
                                 for i in range(len(self.terms))], np.int64)

    def scores(self, docs: np.ndarray, terms: np.ndarray, times: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """The score of each document for each item, from the documents' (doc, term, times) and ``norms``."""
        out = np.zeros(len(norms) * len(self.items), np.int64)
        value = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norms[docs]))
        held = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(held)
        at = 0
        while at < len(terms):  # a bounded number of index entries at a time
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CELLS, "right")))
            n = held[at:end]
            where = np.repeat(self.starts[terms[at:end]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            np.add.at(out, np.repeat(docs[at:end], n) * len(self.items) + self.item[where],
                      np.repeat(value[at:end], n) * self.times[where])
            at = end
        return out.reshape(len(norms), -1)


def _matches(docs: DataFrame, terms) -> DataFrame:
    """Stored (doc_id, n, terms, times) for each document with a term: those of the index, and how often."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = TermSplitter(digits=True)
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], SPLIT_BYTES):
                distinct, found, firsts = split(texts)
                known = pc.fill_null(pc.index_in(distinct, terms.value), -1).to_numpy().astype(np.int64)[found]
                n = np.diff(firsts)
                hit = known >= 0
                owner, term, times = _counted(known[hit], np.repeat(np.arange(len(n)), n)[hit], len(terms.value))
                bounds = pa.array(np.searchsorted(owner, np.arange(len(n) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (term.astype(np.int32), times)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(n)), pa.array(n), *lists],
                                                 names=["doc_id", "n", "terms", "times"]).filter(pa.array(n > 0))
                done += len(n)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(docs.mapInArrow(match, "doc_id bigint, n bigint, terms array<int>, times array<bigint>"), "term-matches")


def _best(matches: DataFrame, index, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """(item, doc_id, score) of the ``most`` best documents for each item in each task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index()
        heaps: list[list] = [[] for _ in items.items]
        least = np.ones(len(heaps), np.int64)  # a score below this can't get into the item's heap
        step = max(1, CELLS // len(heaps))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                norms = 75 + 25 * batch["n"].to_numpy() * n_docs // n_terms
                docs = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["terms"]).to_numpy())
                scores = items.scores(docs, batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy(), norms)
                enough = np.partition(scores, -most, axis=0)[-most] if len(scores) > most else 0
                ids = batch["doc_id"].to_pylist()
                for doc, item in zip(*np.nonzero(scores >= np.maximum(least, enough))):
                    # Of equal scores the smaller id is better, and no id is worst.
                    entry = (int(scores[doc, item]), ids[doc] is not None, -(ids[doc] or 0))
                    heap = heaps[item]
                    if len(heap) < most:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                        least[item] = heap[0][0]
        rows = [(item, -doc if named else None, score)
                for item, heap in zip(items.items.tolist(), heaps) for score, named, doc in heap]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return matches.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term is a run of ASCII letters (case ignored), digits and characters beyond ASCII. It
    weighs more the fewer documents hold it, and counts less in long documents; all arithmetic
    is exact on integers. Only scores above 0 count, and equal ones go by ascending doc_id, a
    null one last. Each row of ``docs`` (doc_id: an integer, text) is a document of its own, and
    each row of ``items`` an item of its own, repeated rows too. Null texts have no terms, and
    other columns are ignored.

    Items are taken in blocks of about ``INDEX_ROWS`` index rows, which bounds what is
    broadcast; each block reads the documents once.
    """
    spark = docs.sparkSession
    items = stored(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "items")
    terms = stored(item_terms(items), "item-terms")
    blocks = -(-terms.count() // INDEX_ROWS)
    found = []
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        index = ItemIndex(rows)
        matches = _matches(docs, spark.sparkContext.broadcast(index.terms))
        n_docs, n_terms = matches.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            break
        held = matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        index.weigh(n_docs, {r.term: r["count"] for r in held})
        found.append(stored(_best(matches, shipped(spark, index), n_docs, n_terms, most)
                            .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64))), "best-documents"))
    best = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint, part int")
    for rows in found:
        best = best.union(rows)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["item", "part"], ["item"]):  # two steps, so that no task gets the heaps of all tasks
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return best.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
