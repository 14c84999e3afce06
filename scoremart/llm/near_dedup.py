"""Near duplicates by improved consistent weighted sampling of TF-IDF shingles.

A text is the set of its five-word shingles, weighted by their frequency in the text and
their rarity in the corpus. Each of 48 samples picks one shingle so that two texts agree
with a probability equal to their weighted Jaccard similarity. Samples in bands of four
find candidates, and the whole texts decide.

Rarity is counted over all documents in a table of hashed counters of fixed size, and it
moves a weight by at most ``RARITY``. A stronger pull would hide large groups of near
copies: their common shingles are frequent just because the copies are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.components import connected_components
from scoremart.llm.storage import stored, unused
from scoremart.llm.words import WordHasher, mix, shingles
from scoremart.operators.joins import broadcast_if_few_rows

WIDTH = 5
BANDS, ROWS = 12, 4
COUNTERS, CHUNK = 1 << 20, 1 << 14
RARITY = 0.1
LEADERS = 256  # texts of a band that others are compared with first
LIKELY = 0.62  # share of equal samples from which a text follows a leader
BLOCK, BLOCK_BYTES = 1024, 4 << 20  # texts of a band that meet as many others in one group
FEATURES = 2048  # columns of the matrices in which texts are compared
ROUNDING = 1e-5  # similarities this close to the threshold are worked out again from exact weights
FEW_ROWS = 200_000  # rows of under 100 bytes that are broadcast at most


def _texts(columns: Iterator[pa.Array]) -> Iterator[Iterator[np.ndarray]]:
    hasher = WordHasher()
    for column in columns:
        words, ends = hasher(column)
        yield (shingles(words[a:b], WIDTH) for a, b in zip(ends[:-1], ends[1:]))


def rarity_table(docs: DataFrame) -> np.ndarray:
    """The weight factor of each hashed counter, from the shingles of all texts in ``docs``.

    What other shingles add to a counter by chance is taken off. Tasks send one table of
    counters each, whatever they have read; the driver gets their sum.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for texts in _texts(batch["text"] for batch in batches):
            found = [np.unique(s) for s in texts]
            if found:
                totals += np.bincount((np.concatenate(found) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        yield rows({i: totals[i * CHUNK:(i + 1) * CHUNK] for i in range(COUNTERS // CHUNK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
                counts = np.frombuffer(counts, np.int64)
                sums[chunk] = sums[chunk] + counts if chunk in sums else counts
        yield rows(sums)

    def rows(by_chunk: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(by_chunk), pa.int32()), pa.array([c.tobytes() for c in by_chunk.values()], pa.binary())],
            names=["chunk", "counts"])

    schema = "chunk int, counts binary"
    summed = (docs.select("text").mapInArrow(count, schema).repartition(16, "chunk").mapInArrow(add, schema))
    counts = np.zeros(COUNTERS)
    for row in summed.collect():
        counts[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.int64)
    n = max(2, docs.count())
    chance = (counts.sum() - counts) / (COUNTERS - 1)
    frequency = np.clip(counts - chance - 3 * np.sqrt(chance), 1, n)
    return (1 + RARITY * np.log(n / frequency) / np.log(n)).astype(np.float32)


def weigh(found: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in order and their TF-IDF weights."""
    distinct, times = np.unique(found, return_counts=True)
    return distinct, ((1 + np.log(times)) * rarity[(distinct >> np.uint64(44)).astype(np.int64)]).astype(np.float32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The sum of the smaller over the sum of the larger weights of all shingles of two texts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum(dtype=float)
    total = a[1].sum(dtype=float) + b[1].sum(dtype=float) - common
    return common / total if total else 0.0


class Sampler:
    """Improved consistent weighted sampling, its random numbers taken from a shingle's hash.

    For sample k a shingle of weight w has r and c drawn from Gamma(2, 1) and b from [0, 1):
    t = floor(ln w / r + b), and the shingle with the least ln c - r (t - b + 1) is picked.
    """

    def __init__(self, n: int = BANDS * ROWS, seed: int = 5):
        x = np.geomspace(1e-4, 60, 200_000)
        gamma = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - np.exp(-x) * (1 + x), x)
        self.gamma, self.log_gamma = gamma.astype(np.float32), np.log(gamma).astype(np.float32)
        self.factors = np.random.default_rng(seed).integers(1 << 62, 1 << 63, n, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)

    def __call__(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The picks of one text as hashes of (shingle, t)."""
        logs, n = np.log(weights), len(self.factors)
        best, picks = np.full(n, np.inf, np.float32), np.zeros(n, np.uint64)
        for at in range(0, len(found), 1024):  # stays in the processor's cache
            part = found[at:at + 1024]
            bits = part * self.factors
            bits ^= bits >> np.uint64(32)
            bits *= np.uint64(0xD6E8FEB86659FD93)
            r = self.gamma.take((bits >> np.uint64(48)).view(np.int64))
            c = self.log_gamma.take(((bits >> np.uint64(32)) & np.uint64(0xFFFF)).view(np.int64))
            b = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(1 / 65536)
            t = np.floor(logs[at:at + 1024] / r + b)
            c -= r * (t - b + 1)
            where = c.argmin(1)
            rows = np.arange(n)
            better = c[rows, where] < best
            best[better] = c[rows, where][better]
            picks[better] = mix(part[where] + t[rows, where].astype(np.int64).astype(np.uint64))[better]
        return picks


def sign(text: Column, rarity) -> Column:
    """A struct of ``bands`` (a hash for each) and ``sample`` (a byte of each pick); null without a word.

    ``rarity`` is a broadcast table from ``rarity_table``.
    """
    @F.arrow_udf("struct<bands:array<bigint>,sample:binary>")
    def signatures(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler, powers = Sampler(), mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        numbers = np.arange(BANDS, dtype=np.uint64)
        for texts in _texts(columns):
            bands, samples = [], []
            for found in texts:
                if not len(found):
                    bands.append(None)
                    samples.append(None)
                    continue
                picks = sampler(*weigh(found, rarity.value))
                bands.append(mix((picks.reshape(BANDS, ROWS) * powers).sum(1) + numbers).view(np.int64))
                samples.append((picks >> np.uint64(56)).astype(np.uint8).tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(bands, pa.list_(pa.int64())), pa.array(samples, pa.binary())], names=["bands", "sample"])

    return signatures(text)


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row, sorted by band, the first earlier row of its band that looks like it.

    Rows without one lead others. Memory holds up to ``LEADERS`` leaders of one band; whom they
    do not attract is compared with the whole band later.
    """
    at, leaders, samples = None, [], []
    for batch in batches:
        bands = batch["band"].to_numpy()
        leader = batch["leader"].to_numpy(zero_copy_only=False).astype(float)
        free = np.isnan(leader)
        alone = np.ones(len(bands), bool)
        alone[1:] &= bands[1:] != bands[:-1]
        alone[:-1] &= bands[1:] != bands[:-1]
        if len(bands):
            alone[0] &= bands[0] != at
            alone[-1] = False
        nodes, chosen = batch["node"].to_pylist(), batch["leader"].to_pylist()
        for i in np.flatnonzero(~alone & free):
            if bands[i] != at:
                at, leaders, samples = bands[i], [], []
            mine = np.frombuffer(batch["sample"][int(i)].as_py(), np.uint8)
            if leaders:
                alike = (np.asarray(samples) == mine).mean(1)
                if alike.max() >= LIKELY:
                    chosen[i] = leaders[int(alike.argmax())]
                    continue
            if len(leaders) < LEADERS:
                leaders.append(nodes[i])
                samples.append(mine)
        kept = pa.array([s if c is None else None for s, c in zip(batch["sample"].to_pylist(), chosen)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["band"], batch["node"], kept, pa.array(chosen, pa.int64())],
            names=["band", "node", "sample", "leader"])


def candidates(nodes: DataFrame) -> DataFrame:
    """Distinct (leader, node) pairs that share a band and most samples.

    Texts first find leaders within each task. Only those who lead go to the task that owns
    the band, so it does not get all texts of a large group.
    """
    schema = "band bigint, node bigint, sample binary, leader bigint"
    rows = nodes.select(F.explode("bands").alias("band"), "node", "sample", F.lit(None).cast("long").alias("leader"))
    led = stored(rows.sortWithinPartitions("band", "node").mapInArrow(_lead, schema), "leaders")
    again = (led.where("leader is null").repartition("band").sortWithinPartitions("band", "node").mapInArrow(_lead, schema))
    return led.union(again).where("leader is not null").select("leader", "node").distinct()


def _shared(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` (band, node, size, component) of the bands in which several components meet."""
    mixed = (rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    return stored(rows.join(broadcast_if_few_rows(stored(mixed, "bands"), FEW_ROWS), "band", "left_semi"), "shared-bands")


def _occurrences(found: list[np.ndarray], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owner, name and weight of each shingle's first, second, ... occurrence in each text.

    The weights of a shingle's occurrences add up to its weight in the text, so what two texts
    have in common is the weight of the occurrences that both have.
    """
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    shingle = np.concatenate([np.sort(f) for f in found])
    new = np.ones(len(owner), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    number = np.arange(len(owner)) - np.repeat(starts, np.diff([*starts, len(owner)]))
    weight = np.where(new, 1.0, np.log1p(1 / np.maximum(number, 1))) * rarity[(shingle >> np.uint64(44)).astype(np.int64)]
    return owner, mix(shingle + number.astype(np.uint64)), weight


def links_between(found: list[np.ndarray], components: np.ndarray, rarity: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of texts of at least ``threshold`` that join all ``components`` that such pairs can join.

    Every text is compared with those of all other components, in products of matrices with a
    column for each occurrence that several texts have. A link is left out if earlier ones join
    its components already, so there are fewer links than texts.
    """
    owner, name, weight = _occurrences(found, rarity)
    n, total = len(found), np.bincount(owner, weight, len(found))
    _, column, times = np.unique(name, return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, weight = owner[common], np.sqrt(weight[common])
    _, column = np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, weight, column = owner[order], weight[order], column[order]
    both = np.zeros((n, n))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, FEATURES):
        a, b = np.searchsorted(column, [first, first + FEATURES])
        part = np.zeros((n, min(FEATURES, int(column[-1]) + 1 - first)), np.float32)
        part[owner[a:b], column[a:b] - first] = weight[a:b]
        both += part @ part.T
    alike = both / np.maximum(total[:, None] + total - both, 1e-9)
    linked = (alike >= threshold - ROUNDING) & (components[:, None] != components)
    out, joined = [], components.copy()
    for i in np.flatnonzero(linked.any(1)):
        partners = np.flatnonzero(linked[i])
        for j in partners[np.argsort(-alike[i, partners], kind="stable")]:
            if joined[i] != joined[j] and (alike[i, j] >= threshold + ROUNDING or weighted_jaccard(
                    weigh(found[i], rarity), weigh(found[j], rarity)) >= threshold):
                out.append((int(i), int(j)))
                joined[joined == joined[j]] = joined[i]
    return out


def _meetings(rows: DataFrame) -> DataFrame:
    """(band, a, b, node, component): groups in which all texts of different components meet.

    ``rows`` are those of ``_shared``. In each band, the texts outside its largest component have
    to meet all others. Both sides are dealt into blocks of bounded size, and every two blocks
    meet in a group of their own, so no task grows with the band.
    """
    blocks = lambda n, size: F.ceil(F.greatest(F.col(n) / BLOCK, F.col(size) / BLOCK_BYTES)).cast("int")
    bands = (rows.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size")).groupBy("band")
             .agg(F.max(F.struct("n", "component", "size")).alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size"))
             .select("band", F.col("most.component").alias("largest"), blocks("n", "size").alias("blocks"), "n", "size",
                     (F.col("n") - F.col("most.n")).alias("asking"), (F.col("size") - F.col("most.size")).alias("asking_size"))
             .withColumn("asking_blocks", F.when(F.col("blocks") > 1, blocks("asking", "asking_size")).otherwise(1)))
    dealt = rows.join(broadcast_if_few_rows(stored(bands.select("band", "largest", "blocks", "asking_blocks"), "bands"), FEW_ROWS), "band")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = dealt.where("component <> largest and blocks > 1").select(
        "band", F.pmod(F.xxhash64("node", F.lit(1)), "asking_blocks").cast("int").alias("a"), every("blocks").alias("b"), "node", "component")
    return dealt.select("band", every("asking_blocks").alias("a"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("b"),
                        "node", "component").union(asking)


def further_links(rows: DataFrame, nodes: DataFrame, docs: DataFrame, rarity, threshold: float) -> DataFrame:
    """Stored (a, b): links between texts of different components that share a band, enough to join them.

    Whole texts are compared in the task in which they meet, so no list of pairs is ever made.
    """
    needed = stored(_meetings(rows).join(nodes.select("node", "id", "mark"), "node"), "texts-needed")
    texts = docs.select("id", "mark", "text").join(broadcast_if_few_rows(needed, FEW_ROWS), ["id", "mark"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, at, held = WordHasher(), None, []

        def links() -> pa.RecordBatch:
            nodes, components = (np.array([h[k] for h in held], np.int64) for k in (0, 1))
            found = links_between([h[2] for h in held], components, rarity.value, threshold) if len(set(components)) > 1 else []
            pairs = nodes[np.array(found, np.int64).reshape(-1, 2)]
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            words, ends = hasher(batch["text"])
            groups = zip(*(batch[c].to_pylist() for c in ("band", "a", "b")))
            for i, (group, node, component) in enumerate(zip(groups, batch["node"].to_pylist(), batch["component"].to_pylist())):
                if group != at and held:
                    yield links()
                    held = []
                at = group
                held.append((node, component, shingles(words[ends[i]:ends[i + 1]], WIDTH)))
        if held:
            yield links()

    met = texts.select("band", "a", "b", "node", "component", "text").repartition("band", "a", "b").sortWithinPartitions("band", "a", "b")
    return stored(met.mapInArrow(compare, "a bigint, b bigint"), "links-found")


def verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, rarity, threshold: float) -> DataFrame:
    """``pairs`` with ``linked``: whether the whole texts are similar enough.

    Each leader's text travels once for every thousand of its pairs, and each other text once.
    """
    groups = pairs.groupBy("leader").agg(F.ceil(F.count("*") / 1000).cast("int").alias("groups"))
    members = pairs.join(groups, "leader").select(
        "leader", "node", F.pmod(F.hash("node"), F.col("groups")).alias("group"))
    leaders = groups.select("leader", F.col("leader").alias("node"),
                            F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    needed = stored(members.union(leaders).join(nodes.select("node", "id", "mark"), "node"), "texts-needed")
    texts = docs.select("id", "mark", "text").join(broadcast_if_few_rows(needed, FEW_ROWS), ["id", "mark"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, at, first = WordHasher(), None, None
        for batch in batches:
            words, ends = hasher(batch["text"])
            out = []
            for i, (leader, node) in enumerate(zip(batch["leader"].to_pylist(), batch["node"].to_pylist())):
                mine = weigh(shingles(words[ends[i]:ends[i + 1]], WIDTH), rarity.value)
                if leader == node:
                    at, first = leader, mine
                else:
                    assert at == leader, "a leader's text comes first"
                    out.append((leader, node, weighted_jaccard(first, mine) >= threshold))
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.bool_()))],
                names=["leader", "node", "linked"])

    dealt = (texts.select("leader", "group", "node", "text").repartition("leader", "group")
             .sortWithinPartitions("leader", "group", F.col("node") != F.col("leader")))
    return stored(dealt.select("leader", "node", "text").mapInArrow(
        compare, "leader bigint, node bigint, linked boolean"), "links-found")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with the component of their node, which is the node itself if it has no link."""
    return (rows.drop("component").join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _mark() -> Column:
    """The same for equal texts only; null equals empty."""
    text = F.coalesce("text", F.lit(""))
    return F.concat(F.hex(F.xxhash64(text)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), text)))


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """The class_id and class_size of each distinct text, by its ``mark``.

    ``first`` tells the one text of each class that has its smallest doc_id.
    """
    spark = docs.sparkSession
    ident = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), _mark().alias("mark"), ident.alias("id"), "doc_id")
    rarity = spark.sparkContext.broadcast(rarity_table(docs))
    signed = rows.select("mark", "id", "doc_id", F.octet_length("text").alias("size"), sign(F.col("text"), rarity).alias("s"))
    nodes = stored(
        signed.groupBy("mark").agg(F.min("id").alias("id"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                   F.first("size").alias("size"), F.first("s.bands").alias("bands"), F.first("s.sample").alias("sample"))
        .withColumn("node", F.monotonically_increasing_id()), "signatures")
    signed = nodes.where("bands is not null")
    checked = verify(stored(candidates(signed), "candidates"), nodes, rows, rarity, threshold)
    links = checked.where("linked").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    components = connected_components(links)
    shared = _shared(_with_component(signed.select("node", "bands", "size"), components).select(
        F.explode("bands").alias("band"), "node", "size", "component"))
    further = further_links(shared, nodes, rows, rarity, threshold)
    if not further.isEmpty():
        components = connected_components(further.union(components))
    classed = _with_component(nodes, components)
    classes = classed.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node"))["node"].alias("lead"))
    return classed.select("mark", "component", "node").join(classes, "component").select(
        "mark", "class_id", "class_size", (F.col("node") == F.col("lead")).alias("first"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with class_id and class_size, which replace columns of those names.

    Texts belong to one class if equal (null equals empty) or joined by a chain of links of
    at least ``threshold``. class_id is the smallest doc_id of the class, null if it has none.
    A text of fewer than five words is one shingle, so only white space may differ.
    In each band, texts are first compared with a leader, which joins most of a class at little
    cost. Then all texts of different components that still share a band are compared.
    """
    named, docs = _classes(docs, threshold).drop("first"), docs.drop("class_id", "class_size")
    joined, = unused(docs, "mark")
    return docs.withColumn(joined, _mark()).join(named.withColumnRenamed("mark", joined), joined).drop(joined)


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: one with the smallest doc_id, null if all are."""
    mark, least = unused(docs, "mark", "least")
    chosen = _classes(docs, threshold).where("first").select(F.col("mark").alias(mark), F.col("class_id").alias(least))
    kept = docs.withColumn(mark, _mark()).join(chosen, mark).where(F.col("doc_id").eqNullSafe(F.col(least)))
    return kept.dropDuplicates([mark]).select(*docs.columns)
