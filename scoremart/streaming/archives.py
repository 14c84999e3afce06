"""Landing export archives as they arrive on a stream.

Each micro-batch lists the CSV members of its new archives, merges them
into the landing manifest (per base name: the greatest (archive_path,
member) wins, candidates add up), copies the members that became winners
into the landing folder, and then commits the new manifest together with
the batch number. A re-executed batch finds its number not yet committed
and redoes the same, idempotent, copies.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.sources.archives import csv_discovery, landing_winners, write_members, zip_members
from scoremart.streaming.common import run_available

MANIFEST = "landing_manifest"
MANIFEST_COLUMNS = ["file_name", "archive_path", "member", "size", "candidates"]


def merge_manifest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Manifest after adding a batch's per-name winners and candidate counts."""
    if current is None:
        return batch.select(*MANIFEST_COLUMNS)
    both = current.select(*MANIFEST_COLUMNS).unionByName(batch.select(*MANIFEST_COLUMNS))
    return (both.groupBy("file_name")
            .agg(F.max(F.struct("archive_path", "member", "size")).alias("w"),
                 F.sum("candidates").alias("candidates"))
            .select("file_name", "w.archive_path", "w.member", "w.size", "candidates"))


def land_stream(stream: DataFrame, landing_dir: str, warehouse, checkpoint: str) -> DataFrame:
    """Keep ``landing_dir`` and the manifest current as archives stream in."""

    def process(batch: DataFrame, batch_id: int) -> None:
        note = warehouse.note(MANIFEST) if warehouse.exists(MANIFEST) else None
        if note is not None and json.loads(note)["batch_id"] >= batch_id:
            return
        bundles = batch.select("archive_path", "payload")
        batch_winners = landing_winners(csv_discovery(zip_members(bundles)))
        current = warehouse.read(MANIFEST) if warehouse.exists(MANIFEST) else None
        merged = merge_manifest(current, batch_winners).cache()
        changed = merged.join(batch_winners.select("file_name", "archive_path", "member"),
                              ["file_name", "archive_path", "member"], "left_semi")
        write_members(changed, bundles, landing_dir).write.format("noop").mode(
            "overwrite").save()
        warehouse.replace(MANIFEST, merged, note=json.dumps({"batch_id": batch_id}))
        merged.unpersist()

    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    if not warehouse.exists(MANIFEST):
        return stream.sparkSession.createDataFrame(
            [], "file_name string, archive_path string, member string, size long, "
                "candidates long")
    return warehouse.read(MANIFEST)
