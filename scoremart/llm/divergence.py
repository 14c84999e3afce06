"""How far the sources of each language differ in their words.

For each language, the counts of its terms by source form a matrix that is mostly empty. Its
columns are dealt into blocks, and each block is held as a quadtree whose empty quadrants are
not stored. Two sources are compared by going down both of their paths at once, and only to
cells where one of them has a count. All other terms cost the same for a pair of sources, so
they are priced with one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremart.llm.storage import stored
from scoremart.llm.terms import TermSplitter
from scoremart.llm.words import slices

SCALE = 1_000_000_000
BLOCK = 1024  # terms of a language that share a quadtree
QUADRANTS = 1 << 18  # pairs of quadrants that are opened together
SPLIT_BYTES = 16 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences of each term, and documents that hold it.

    A row may repeat with other counts; their sum is right.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = TermSplitter(digits=False)
        for batch in batches:
            lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            groups = lang.indices.to_numpy().astype(np.int64) * (len(source.dictionary) or 1) + source.indices.to_numpy()
            done = 0
            for texts in slices(batch["text"], SPLIT_BYTES):
                distinct, terms, firsts = split(texts)
                width = len(distinct) or 1
                pairs, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(firsts)) * width + terms, return_counts=True)
                cells, where = np.unique(groups[done:done + len(texts)][pairs // width] * width + pairs % width, return_inverse=True)
                group, term = np.divmod(cells, width)
                total = np.zeros(len(cells), np.int64)
                np.add.at(total, where, times)
                named = [d.take(pa.array(i)) for d, i in zip(
                    (lang.dictionary, source.dictionary), np.divmod(group, len(source.dictionary) or 1))]
                yield pa.RecordBatch.from_arrays(
                    [*named, distinct.take(pa.array(term)), pa.array(total), pa.array(np.bincount(where, minlength=len(cells)))],
                    names=["lang", "source", "term", "count", "docs"])
                done += len(texts)

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, count bigint, docs bigint")


class Quadtree:
    """The filled cells (row, column, value) of a square matrix; empty quadrants have no node."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, side: int):
        self.depth = max(1, int(side - 1).bit_length())
        order, (rows, columns) = np.arange(len(rows)), (rows, columns)
        self.levels: list[np.ndarray] = []  # from the root down: each node's four children, -1 if empty
        nodes = rows * (1 << self.depth) + columns
        for level in range(self.depth, 0, -1):
            r, c = nodes >> level, nodes & ((1 << level) - 1)
            parents, mine = np.unique((r >> 1 << level - 1) | c >> 1, return_inverse=True)
            children = np.full((len(parents), 4), -1)
            children[mine, (r & 1) * 2 + (c & 1)] = order
            self.levels.insert(0, children)
            nodes, order = parents, np.arange(len(parents))
        self.values = values

    def pairs(self, n_rows: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For rows a < b, all columns in which one of them is filled: a, b and the two cells, -1 if empty."""
        if not len(self.values):
            return
        waiting = [(0, *np.zeros((4, 1), np.int64))]
        while waiting:
            level, left, right, a, b = waiting.pop()
            if len(a) > QUADRANTS:
                half = len(a) // 2
                waiting += [(level, *(x[part] for x in (left, right, a, b))) for part in (slice(half), slice(half, None))]
                continue
            if level == self.depth:
                yield a, b, left, right
                continue
            children = np.vstack([self.levels[level], np.full((1, 4), -1)])  # an empty quadrant is node -1
            ra, rb, column = (x.ravel()[:, None] for x in np.indices((2, 2, 2)))
            left, right = children[left, ra * 2 + column], children[right, rb * 2 + column]
            a, b = 2 * a + ra, 2 * b + rb
            rest = self.depth - level - 1
            open_ = ((left >= 0) | (right >= 0)) & (b << rest < n_rows) & ((a < b) | (a == b) & (rest > 0))
            waiting.append((level + 1, left[open_], right[open_], a[open_], b[open_]))


def _compare(table: pa.Table) -> pa.Table:
    """Sums over a block's filled terms for each pair of sources, and how many terms those were.

    ``table`` has a row for each cell and, with a null term, each source's price of an empty cell.
    """
    table = table.combine_chunks()
    empty = table.filter(pc.is_null(table["term"]))
    sources, unseen = empty["source"].combine_chunks(), empty["p"].to_numpy()
    cells = table.filter(pc.is_valid(table["term"]))
    rows = pc.index_in(cells["source"], sources).to_numpy().astype(np.int64)
    columns = cells["term"].combine_chunks().dictionary_encode()
    tree = Quadtree(rows, columns.indices.to_numpy().astype(np.int64), cells["p"].to_numpy(),
                    max(len(sources), len(columns.dictionary)))
    found: list[tuple[np.ndarray, ...]] = [tuple(np.zeros((3, 0), np.int64))]
    for a, b, left, right in tree.pairs(len(sources)):
        p = np.where(left >= 0, tree.values[left], unseen[a])
        q = np.where(right >= 0, tree.values[right], unseen[b])
        pair, where, terms = np.unique(a * len(sources) + b, return_inverse=True, return_counts=True)
        value = np.zeros(len(pair), np.int64)
        np.add.at(value, where, (p - q) * (p - q) // (p + q))
        found.append((pair, value, terms))
    pair, value, terms = map(np.concatenate, zip(*found))
    a, b = np.divmod(pair, len(sources) or 1)
    lang = pa.array([table["lang"][0].as_py()] * len(pair), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(a)), "other": sources.take(pa.array(b)),
                     "value": value, "terms": terms.astype(np.int64)})


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share in billionths, from 1, rounded down; exact for any count."""
    whole = (count.cast("decimal(19,0)") + 2) * SCALE
    return 1 + F.call_function("div", whole, total.cast("decimal(19,0)") + 2 * n_terms).cast("long")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """What sets the sources of each language apart: lang, source, part, item, value, rank.

    ``docs`` has text, lang and source; nulls there count as empty, and other columns are
    ignored. A term is a run of letters, case ignored for A to Z; those in fewer than
    ``least_docs`` documents of a language are left out. Part ``pair`` gives the distance to each
    other source of the language, largest first, and part ``term`` the ``top_terms`` terms that
    are most overused in comparison with the whole language. Equal values go by item.

    The result has a row for every pair of sources, so sources must be few enough for that.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    # One row for each term, with a count for each source that has it.
    terms = stored(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("in_lang"), F.collect_list(F.struct("source", "count")).alias("cells"))
        .where(F.col("docs") >= least_docs).drop("docs"), "term-counts")
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total"))
    cells = terms.select("lang", "term", "in_lang", F.inline("cells"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    groups = stored(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
                    .select("lang", "source", zero("n_terms"), zero("lang_total"), zero("total")), "sources")
    has_terms = groups.where("n_terms > 0").withColumn("unseen", _share(F.lit(0), F.col("total"), F.col("n_terms")))
    priced = stored(cells.join(has_terms, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("n_terms")).alias("p"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("n_terms")).alias("q"),
        F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / BLOCK)).alias("block")), "term-shares")

    blocks = priced.select("lang", "block").distinct().join(has_terms, "lang").select(
        "lang", "block", "source", F.lit(None).cast("string").alias("term"), F.col("unseen").alias("p"))
    sums = (priced.select("lang", "block", "source", "term", "p").union(blocks).groupBy("lang", "block")
            .applyInArrow(_compare, "lang string, source string, other string, value bigint, terms bigint")
            .groupBy("lang", "source", "other").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms")))
    both = sums.union(sums.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value", "terms"))
    unseen = F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("n_terms", F.lit(1))))
    mine = groups.select("lang", "source", "n_terms", unseen.alias("mine"))
    others = groups.select("lang", F.col("source").alias("other"), unseen.alias("others"))
    pairs = (mine.join(others, "lang").where("source <> other").join(both, ["lang", "source", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                     F.when(F.col("n_terms") > 0, F.coalesce("value", F.lit(0)) + (F.col("n_terms") - F.coalesce("terms", F.lit(0)))
                            * _distance(F.col("mine"), F.col("others"))).otherwise(0).alias("value")))
    overused = priced.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", place).union(overused.select("*", place).where(F.col("rank") <= top_terms))
