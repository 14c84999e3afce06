"""Exact de-duplication through an extendible-hash index kept on shared storage.

A directory maps the first bits of a text's hash to buckets. It doubles whenever a
bucket over capacity already uses all its bits, and the bucket splits. One owner task
handles each bucket: it chains the entries whose hashes collide, compares their bytes
and writes one index record for each distinct text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.storage import stored, unused


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def grow_directory(sizes: dict[int, int], bits: int, capacity: int) -> list[int]:
    """Split overfull buckets until none holds more than ``capacity`` bytes or ``bits`` are used up.

    ``sizes``: bytes under each prefix of ``bits`` bits. Returns the bucket of each prefix of
    the directory's depth, which is the logarithm of its length.
    """
    until = [0, *accumulate(sizes.get(p, 0) for p in range(1 << bits))]
    directory, depth, buckets = [0], 0, 1
    todo = [(0, 0, 0)]  # a bucket, and the prefix that all of its keys share, with its length
    while todo:
        bucket, prefix, length = todo.pop()
        spare = bits - length
        if until[prefix + 1 << spare] - until[prefix << spare] <= capacity or not spare:
            continue
        if length == depth:
            directory, depth = [b for b in directory for _ in range(2)], depth + 1
        upper, width = 2 * prefix + 1, 1 << depth - length - 1
        directory[upper * width:(upper + 1) * width] = [buckets] * width
        todo += [(bucket, upper - 1, length + 1), (buckets, upper, length + 1)]
        buckets += 1
    return directory


def _bucket(directory: list[int], key: Column) -> Column:
    depth = len(directory).bit_length() - 1
    table = F.from_json(F.lit(json.dumps(directory)), "array<int>")
    return F.get(table, (F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0)).cast("int"))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of one batch with equal bytes become one, so a huge group shrinks before the shuffle."""
    for batch in batches:
        texts = batch["text"].dictionary_encode()
        found = pa.table({"code": texts.indices, "id": batch["doc_id"], "key": batch["key"],
                          "bucket": batch["bucket"]}).group_by("code").aggregate(
            [("id", "max"), ("id", "count", pc.CountOptions("all")), ("key", "min"), ("bucket", "min")])
        found = found.combine_chunks()
        yield from pa.table({
            "bucket": found["bucket_min"], "key": found["key_min"], "keep_id": found["id_max"],
            "group_size": found["id_count"], "text": texts.dictionary.take(found["code"].combine_chunks()),
        }).to_batches()


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index records from entries sorted by bucket and key; memory holds one chain of distinct texts."""
    chain: dict[str, list] = {}
    at, done = None, []

    def records() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 5
        kinds = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        names = ("bucket", "key", "text_sha256", "keep_id", "group_size")
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def close() -> None:
        for text, (keep, n) in chain.items():
            done.append((*at, hashlib.sha256(text.encode()).hexdigest(), keep, n))
        chain.clear()

    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("bucket", "key", "text", "keep_id", "group_size")))
        for bucket, key, text, keep, n in rows:
            if at != (bucket, key):
                close()
                at = (bucket, key)
            entry = chain.setdefault(text, [None, 0])
            entry[0] = keep if entry[0] is None else entry[0] if keep is None else max(entry[0], keep)
            entry[1] += n
        yield records()
        done.clear()
    close()
    yield records()


def build_index(docs: DataFrame, capacity: int = 64 << 20, most_buckets: int = 1 << 16) -> DataFrame:
    """The stored index of all texts in ``docs`` (doc_id long, text; null is empty).

    One record for each distinct text: bucket, key, text_sha256, keep_id (the largest doc_id)
    and group_size. A bucket has a task of its own and holds ``capacity`` bytes of distinct texts,
    or more where the corpus would need over about ``most_buckets`` of them; its task sorts on
    disk, so that only takes longer. The driver holds the bytes under at most eight times as many
    prefixes. A group of any size enters its owner as one entry for each batch that held a copy.
    """
    entries = docs.select("doc_id", _text().alias("text"), F.xxhash64(_text()).alias("key"))
    different = entries.select("key", (F.octet_length("text") + 32).alias("size")).distinct()
    total = docs.agg(F.sum(F.octet_length(_text()).cast("long") + 32)).first()[0] or 0
    capacity = max(capacity, total // most_buckets)
    bits = max(1, (4 * total // capacity).bit_length())
    prefix = F.shiftrightunsigned("key", 64 - bits).cast("int").alias("prefix")
    sizes = different.groupBy(prefix).agg(F.sum("size").alias("size")).collect()
    directory = grow_directory({r.prefix: r["size"] for r in sizes}, bits, capacity)
    entries = entries.withColumn("bucket", _bucket(directory, F.col("key")))
    combined = entries.mapInArrow(
        _combine, "bucket int, key bigint, keep_id bigint, group_size bigint, text string")
    owned = combined.repartitionById(max(directory) + 1, F.col("bucket")).sortWithinPartitions("bucket", "key")
    return stored(owned.mapInArrow(
        _chain, "bucket int, key bigint, text_sha256 string, keep_id bigint, group_size bigint"), "text-index")


def mark_copies(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; null equals empty. The row with the largest doc_id of
    a group is kept; rows equal in both id and text are one document, and all are marked kept.
    The four results replace columns of those names.
    """
    index = build_index(docs) if index is None else index
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    key, = unused(docs, "key")
    rows = docs.withColumns({key: F.xxhash64(_text()), "text_sha256": F.sha2(_text(), 256)})
    found = index.select(F.col("key").alias(key), "text_sha256", "keep_id", "group_size")
    return rows.join(found, [key, "text_sha256"]).select(
        *docs.columns, "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text: the one with the largest doc_id."""
    kept = mark_copies(docs).where("kept").dropDuplicates(["text_sha256"])
    return kept.select(*(c for c in docs.columns if c in kept.columns))
