"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of documents by a keyed hash. Exact numbers of
blocks per source are split down a tree of output shards, and each shard then
takes its own run of the source's permuted blocks, so no block is drawn twice in
one pass and every shard holds a fair random share of every source.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremart.llm.storage import stored, unused

_UNIT = float(1 << 63)
PLAN = ("size", "source_size", "target", "draws")


def cycled_weights(cycle: Sequence[float] = (5, 2, 1)) -> Callable[[list], list[float]]:
    """Weights for sources in code-point order, repeating ``cycle``."""
    return lambda sources: [cycle[i % len(cycle)] for i in range(len(sources))]


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float,
            least: float = 0.0) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what would exceed that is dealt
    again among the others by weight until nobody is above. With ``least``, a source
    gives at least that many times its size, even if the sum then exceeds the share.
    """
    left, open_ = share * sum(sizes), [i for i, size in enumerate(sizes) if size]
    out = [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] and left * weights[i] / weight > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else left * weights[i] / (weight or 1)
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return [max(x, least * size) for x, size in zip(out, sizes)]


def split_quotas(quotas: Sequence[int], n_shards: int, seed: int) -> np.ndarray:
    """Deal each source's blocks among the shards: rows are shards, columns sources.

    Each tree node gives its left half of the shards their even part of the node's
    blocks; which sources they come from is one multivariate-hypergeometric draw.
    """
    rng, out = np.random.default_rng(seed), np.zeros((n_shards, len(quotas)), np.int64)

    def split(first: int, last: int, counts: np.ndarray) -> None:
        if last - first == 1:
            out[first] = counts
            return
        middle = (first + last) // 2
        part = round(int(counts.sum()) * (middle - first) / (last - first))
        left = rng.multivariate_hypergeometric(counts, part, method="marginals")
        split(first, middle, left)
        split(middle, last, counts - left)

    split(0, n_shards, np.asarray(quotas, np.int64))
    return out


def choose_blocks(words: dict[int, int], target: float, whole: int, rng: np.random.Generator) -> tuple[list[tuple], float]:
    """(block, pass, cut) for each time a block is taken, in random order, and the room left for the cut one.

    All blocks are taken in each of ``whole`` passes. In the next one, a block is passed over if it
    does not fit; the first of those gives only some of its documents. Blocks below 0 are single
    documents and can't be cut.
    """
    blocks = np.array(sorted(words), np.int64)
    chosen = [(int(b), at, False) for at in range(whole) for b in rng.permutation(blocks)]
    room, left = target - whole * sum(words.values()), []
    for b in rng.permutation(blocks).tolist() if room >= 1 else []:
        if words[b] <= room:
            chosen.append((b, whole, False))
            room -= words[b]
        elif b >= 0:
            left.append(b)
    return chosen + [(b, whole, True) for b in left[:1]], room


def plan_mixture(docs: DataFrame, size: Column, weigh: Callable[[list], list[float]], *,
                 share: float = 1.5, most: float = 2.0, least: float = 0.0, n_shards: int = 16,
                 block_size: int = 200_000, max_blocks: int = 1000, seed: int = 7) -> DataFrame:
    """``docs`` with what the mixture takes of each row.

    Adds size, source_size, target (of the row's source; null is a source of its own, the
    last) and draws, an array of (pass, shard), one for each time the whole row is taken;
    they replace columns of those names. Needs doc_id, text and source, any of them null.
    Equal rows are taken together, and rows without words go with their block. A source stays
    below its target by less than the smallest document left over in the block that is cut,
    or, if no block is left but documents larger than a block, by less than those. Reruns on the
    same rows give the same result.

    The driver holds the word counts of at most ``max_blocks`` blocks of each source and of its
    documents larger than a block, which are fewer still. Sources are the few named parts of a
    mixture, not a column that grows with the data.
    """
    mark = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit("")))
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    source = F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit("")))
    marked = lambda *first: docs.select(*first, source.alias("src"), mark.alias("mark"),
                                        F.coalesce(size, F.lit(0)).cast("long").alias("words"))
    sizes = stored(marked(), "mix-sizes")
    totals = sorted((r.src, r.words) for r in sizes.groupBy("src").agg(F.sum("words").alias("words")).collect())
    names, words = [t[0] for t in totals], [t[1] for t in totals]
    aims = targets(words, weigh(names), share, most, least)
    n_blocks = [min(max_blocks, max(1, round(w / block_size))) for w in words]

    def listed(rows: list[dict], kinds: str) -> DataFrame:
        return F.broadcast(docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kinds}>>"))))

    table = listed([{"src": s, "source_size": w, "target": t, "n": n} for s, w, t, n in zip(names, words, aims, n_blocks)],
                   "src:string,source_size:bigint,target:double,n:bigint")

    def block(frame: DataFrame) -> DataFrame:
        """With the source's totals and the block that the row's mark falls into; a huge document is its own."""
        place = (F.shiftrightunsigned(F.col("mark"), 1) / F.lit(_UNIT) * F.col("n")).cast("long")
        alone = F.col("words") > F.greatest(F.col("source_size") / F.col("n"), F.lit(block_size))
        return frame.join(table, "src").withColumn("block", F.when(
            alone, F.least(F.col("mark"), F.bitwise_not("mark"))).otherwise(F.least(place, F.col("n") - 1)))

    sized = block(sizes)
    held: dict[str, dict[int, int]] = {s: {} for s in names}
    for r in sized.groupBy("src", "block").agg(F.sum("words").alias("words")).collect():
        held[r.src][r.block] = r.words
    chosen, cuts = {}, []
    for i, (s, w, t) in enumerate(zip(names, words, aims)):
        chosen[s], room = choose_blocks(held[s], t, int(t // w) if w else int(least), np.random.default_rng([seed, i]))
        cuts += [{"src": s, "block": b, "room": room} for b, _, cut in chosen[s] if cut]
    # The block that is cut gives its smallest documents as long as they fit.
    upto = Window.partitionBy("src", "block").orderBy("words", "mark")
    fitting = (sized.join(listed(cuts, "src:string,block:bigint,room:double"), ["src", "block"])
               .withColumn("sum", F.sum("words").over(upto)).where("sum <= room")
               .groupBy("src").agg(F.max(F.struct("words", "mark")).alias("last")).collect()) if cuts else []
    last = {r.src: r["last"].asDict() for r in fitting}
    dealt = split_quotas([len(chosen[s]) for s in names], n_shards, seed) if names else np.zeros((1, 0))
    plans: dict[tuple, list] = {}
    for i, s in enumerate(names):
        shards = np.repeat(np.arange(n_shards), dealt[:, i]).tolist()
        for (b, at, cut), shard in zip(chosen[s], shards):
            if not cut or s in last:
                plans.setdefault((s, b), []).append({"pass": at, "shard": shard, "last": last[s] if cut else None})
    draws = listed([{"src": s, "block": b, "plan": plan} for (s, b), plan in plans.items()],
                   "src:string,block:bigint,plan:array<struct<pass:int,shard:int,last:struct<words:bigint,mark:bigint>>>")
    taken = F.transform(F.filter(F.coalesce("plan", F.array()), lambda d: d["last"].isNull() | (
        F.struct("words", "mark") <= d["last"])), lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard")))
    return (block(marked(row)).join(draws, ["src", "block"], "left")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in PLAN),
                    F.col("words").alias("size"), "source_size", "target", taken.alias("draws")))


def source_shares(planned: DataFrame) -> DataFrame:
    """For each source of a plan, its part of all words wanted and of all words taken: source, target_share, taken_share."""
    by_source = planned.groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("size") * F.size("draws")).alias("taken"))
    total = by_source.agg(F.sum("target").alias("all_wanted"), F.sum("taken").alias("all_taken"))
    return by_source.join(F.broadcast(total)).select(
        "source", F.try_divide("target", "all_wanted").alias("target_share"), F.try_divide("taken", "all_taken").alias("taken_share"))


def draw_mixture(planned: DataFrame, n_shards: int = 16, seed: int = 7) -> DataFrame:
    """The mixture itself: one row for each draw, moved to its shard once and shuffled there.

    Returns the columns of ``planned`` but for its plan, with ``shard`` added.
    """
    draw, luck = unused(planned, "draw", "luck")
    drawn = planned.withColumn(draw, F.explode("draws"))
    kept = [c for c in planned.columns if c not in PLAN and c.lower() != "shard"]
    return (drawn.select(*kept, F.col(draw)["shard"].alias("shard"),
                         F.xxhash64(F.lit(seed), "doc_id", F.col(draw)["pass"]).alias(luck))
            .repartition(n_shards, "shard").sortWithinPartitions("shard", luck).drop(luck))


def mix(docs: DataFrame, size: Column, weigh: Callable[[list], list[float]], **options) -> DataFrame:
    """Each row of ``docs`` as often as the mixture takes it, with all its columns and no others.

    ``options`` are those of ``plan_mixture``.
    """
    own = {c: unused(docs, f"own_{c}")[0] for c in docs.columns if c.lower() in (*PLAN, "shard")}
    drawn = draw_mixture(plan_mixture(docs.withColumnsRenamed(own), size, weigh, **options))
    return drawn.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))
