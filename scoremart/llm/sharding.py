"""Histogram sort: range shards of near-equal bytes from exact counts below candidate keys."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremart.llm.storage import stored, unused

KEY_DIGITS = 32
PROBE_DIGITS = 3  # each round probes 16**3 boundaries inside every open interval


def document_key(text: str = "text", row_id: str = "doc_id") -> Column:
    """A 32-digit sort key: hash of the text, then the id, so equal texts are neighbours."""
    digits = [F.lpad(F.hex(F.coalesce(c, F.lit(0))), 16, "0")
              for c in (F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.col(row_id).cast("long"))]
    return F.lower(F.concat(*digits))


def _after(prefix: str) -> str:
    """The smallest boundary above every key that starts with ``prefix``."""
    value = int(prefix, 16) + 1
    return format(value, f"0{len(prefix)}x") if value < 16 ** len(prefix) else "g"


def find_splitters(keys: DataFrame, n_parts: int, total: int, tolerance: float) -> list[tuple[str, int, int]]:
    """Boundaries that cut ``keys`` (key, size) into parts of near-equal bytes.

    Each round counts bytes and rows in all cells between the probes of the
    intervals still open, in one distributed aggregate. A splitter is settled at
    the nearer edge of the cell that holds its target once that edge misses it by
    at most ``tolerance`` of a part's bytes; otherwise its cell is probed more
    finely. The driver holds at most 4096 counts for each open splitter.
    Returns (boundary, bytes below, rows below) in order.
    """
    share = total / n_parts
    todo = {"": [(i * share, 0, 0) for i in range(1, n_parts)]}
    done: list[tuple[str, int, int]] = []
    depth = 0
    while todo:
        cells = keys
        if depth:
            cells = cells.where(F.substring("key", 1, depth).isin(list(todo)))
        counted = (cells.groupBy(F.substring("key", 1, depth + PROBE_DIGITS).alias("cell"))
                   .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
        depth += PROBE_DIGITS
        by_parent: dict[str, list] = {}
        for row in sorted(counted):
            by_parent.setdefault(row.cell[:depth - PROBE_DIGITS], []).append(row)
        finer: dict[str, list] = {}
        for parent, targets in todo.items():
            below, rows = targets[0][1], targets[0][2]
            found = iter(by_parent[parent])
            cell = next(found)
            for target, *_ in targets:
                while below + cell.bytes < target:
                    below, rows = below + cell.bytes, rows + cell.rows
                    cell = next(found)
                low, high = target - below, below + cell.bytes - target
                if min(low, high) <= tolerance * share or depth >= KEY_DIGITS:
                    done.append((cell.cell, below, rows) if low <= high
                                else (_after(cell.cell), below + cell.bytes, rows + cell.rows))
                else:
                    finer.setdefault(cell.cell, []).append((target, below, rows))
        todo = finer
    return sorted(done)


def _lookup(splitters: list[tuple[str, int, int]], key: Column) -> Column:
    """The number of splitters at or below ``key``, by its first digits and then the few cuts there."""
    cells = [{"base": 0, "cuts": []} for _ in range(16 ** PROBE_DIGITS)]
    for cut, *_ in splitters:
        if cut != "g":
            cells[int(cut[:PROBE_DIGITS].ljust(PROBE_DIGITS, "0"), 16)]["cuts"].append(cut)
    base = 0
    for cell in cells:
        cell["base"] = base
        base += len(cell["cuts"])
    table = F.from_json(F.lit(json.dumps(cells)), "array<struct<base:int,cuts:array<string>>>")
    cell = F.get(table, F.conv(F.substring(key, 1, PROBE_DIGITS), 16, 10).cast("int"))
    return cell["base"] + F.size(F.filter(cell["cuts"], lambda cut: cut <= key))


def histogram_shards(docs: DataFrame, n_shards: int, size: Column, key: Column | None = None,
                     tolerance: float = 0.01, part_bytes: int = 256 << 20) -> DataFrame:
    """Sort ``docs`` into ``n_shards`` ranges of near-equal ``size``, each row with its gapless slot.

    Adds ``shard`` (int, from 0) and ``slot`` (long, from 0 in each shard), which
    replace columns of those names. Shards larger than ``part_bytes`` are sorted as
    several parts, so no task holds a whole shard. Rows with equal texts share a
    shard unless a cut must fall inside their group to keep the sizes equal. Only
    rows equal in the whole key cannot be parted. An empty table stays empty.
    """
    key = document_key() if key is None else key
    keys = stored(docs.select(key.alias("key"), size.cast("long").alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, math.ceil(total / n_shards / part_bytes))
    n_parts = n_shards * per_shard
    splitters = find_splitters(keys, n_parts, total, tolerance) if total else []
    rows_below = [0, *(rows for *_, rows in splitters)] + [0] * (n_parts - 1 - len(splitters))
    before = [rows_below[i] - rows_below[i - i % per_shard] for i in range(n_parts)]
    at, part = unused(docs, "key", "part")
    placed = docs.withColumn(at, key).withColumn(part, _lookup(splitters, F.col(at))).drop("shard", "slot")
    in_part = F.row_number().over(Window.partitionBy(part).orderBy(at))
    start = F.get(F.from_json(F.lit(json.dumps(before)), "array<bigint>"), F.col(part))
    return placed.withColumn("slot", (in_part - 1 + start).cast("long")).withColumn(
        "shard", F.floor(F.col(part) / per_shard).cast("int")).drop(at, part)
