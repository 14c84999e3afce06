"""Export archives: listing, discovery, landing and parsing of zip members.

The ``bundles`` table holds one zip archive per row. Archives are opened
inside Spark tasks (``mapInPandas``), so many archives expand in parallel and
no archive passes through the driver. The per-archive Python work is limited
to what a zip codec and the CSV record splitter must do; selection, ranking,
typing and column mapping are Spark expressions.
"""

from __future__ import annotations

import io
import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.functions.text import base_name
from scoremart.operators.joins import broadcast_if_few_rows
from scoremart.sources.csv_handoff import split_fields
from scoremart.sources.fs import arrow_filesystem, full_uri

MEMBER_SCHEMA = "archive_path string, member string, size long"
RECORD_SCHEMA = ("archive_path string, member string, line_no long, "
                 "header array<string>, fields array<string>, raw string")
LANDED_SCHEMA = "file_name string, archive_path string, member string, size long, candidates long"
_BATCH_ROWS = 20_000
# Above this many landed names the winners are joined to the archives by shuffle.
MAX_BROADCAST_WINNERS = 1_000_000


def open_archives(batches):
    """(archive path, opened zip file) of each row."""
    for pdf in batches:
        for path, payload in zip(pdf["archive_path"], pdf["payload"]):
            yield path, zipfile.ZipFile(io.BytesIO(bytes(payload)))


def _list_members(batches):
    rows = []
    for path, archive in open_archives(batches):
        for info in archive.infolist():
            rows.append((path, info.filename, int(info.file_size)))
        if len(rows) >= _BATCH_ROWS:
            yield pd.DataFrame(rows, columns=["archive_path", "member", "size"])
            rows = []
    yield pd.DataFrame(rows, columns=["archive_path", "member", "size"])


def zip_members(bundles: DataFrame) -> DataFrame:
    """One row per member entry of every archive: archive_path, member, size.

    Member names are kept exactly as stored; directory entries have size 0.
    """
    return bundles.select("archive_path", "payload").mapInPandas(_list_members, MEMBER_SCHEMA)


def csv_discovery(members: DataFrame) -> DataFrame:
    """Members whose full name ends in '.csv' (case-sensitive), with their base name."""
    return (members.where(F.col("member").endswith(".csv"))
            .select("archive_path", "member", base_name("member").alias("file_name"), "size"))


def landing_winners(csv_members: DataFrame) -> DataFrame:
    """Per base name, the member with the greatest (archive_path, member) and the clash count."""
    return (csv_members.groupBy("file_name")
            .agg(F.max(F.struct("archive_path", "member", "size")).alias("w"),
                 F.count(F.lit(1)).alias("candidates"))
            .select("file_name", "w.archive_path", "w.member", "w.size", "candidates"))


def _writer(landing_uri: str):
    def write_members(batches):
        filesystem, root = arrow_filesystem(landing_uri)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            out = []
            for path, payload, members in zip(pdf["archive_path"], pdf["payload"], pdf["members"]):
                with zipfile.ZipFile(io.BytesIO(payload)) as archive:
                    for row in members:
                        staged = f"{root}/.{row['file_name']}.{uuid.uuid4().hex}.part"
                        with archive.open(row["member"]) as source, filesystem.open_output_stream(staged) as target:
                            size = _copy(source, target)
                        filesystem.move(staged, f"{root}/{row['file_name']}")
                        out.append((row["file_name"], path, row["member"], size, row["candidates"]))
            yield pd.DataFrame(out, columns=["file_name", "archive_path", "member", "size",
                                             "candidates"])
    return write_members


def _copy(source, target, chunk: int = 1 << 20) -> int:
    """Stream bytes from source to target; return the number copied."""
    total = 0
    while True:
        block = source.read(chunk)
        if not block:
            return total
        target.write(block)
        total += len(block)


def land_archives(bundles: DataFrame, landing_dir: str,
                  manifest_dir: str | None = None) -> DataFrame:
    """Copy each archive's CSV members into ``landing_dir`` under their base names.

    When several CSV members share a base name, the one with the greatest
    (archive_path, member) is landed. Bytes are copied unchanged by the
    tasks, each file staged under a hidden name and then moved into place,
    so a reader never sees half a file; a failed write fails the job.
    The manifest (file_name, archive_path, member, size, candidates) is
    written to ``manifest_dir`` (default: beside the landing folder) and
    returned from there.
    """
    spark = bundles.sparkSession
    manifest_dir = manifest_dir or landing_dir.rstrip("/") + "_manifest"
    winners_dir = manifest_dir.rstrip("/") + "_winners"
    landing_winners(csv_discovery(zip_members(bundles))).write.mode("overwrite").parquet(
        winners_dir)
    winners = spark.read.parquet(winners_dir)
    write_members(winners, bundles, landing_dir).write.mode("overwrite").parquet(manifest_dir)
    return spark.read.parquet(manifest_dir)


def write_members(winners: DataFrame, bundles: DataFrame, landing_dir: str) -> DataFrame:
    """Plan that copies each winner's bytes into ``landing_dir`` and yields its manifest row.

    ``winners`` has file_name, archive_path, member and candidates; the
    payloads come from ``bundles``. Nothing is written until the plan runs.
    An archive's winners are gathered first, so its payload goes to a task
    once, however many of its members are landed. Up to
    ``MAX_BROADCAST_WINNERS`` archives with winners are broadcast, and then
    no payload is shuffled.
    """
    return payloads_to_land(winners, bundles).mapInPandas(
        _writer(full_uri(bundles.sparkSession, landing_dir)), LANDED_SCHEMA)


def payloads_to_land(winners: DataFrame, bundles: DataFrame) -> DataFrame:
    """(archive_path, payload, members): one row per archive that has members to land."""
    by_archive = winners.groupBy("archive_path").agg(
        F.collect_list(F.struct("file_name", "member", "candidates")).alias("members"))
    return bundles.select("archive_path", "payload").join(
        broadcast_if_few_rows(by_archive, MAX_BROADCAST_WINNERS), "archive_path")


def _records_of(path: str, member: str, stream, required: tuple[str, ...]):
    """Yield the data records of one member, streamed; nothing for a member without the header.

    Each line is parsed by itself, whatever its length, and bytes that are not
    UTF-8 are replaced, so damage in one line never costs another line.
    """
    lines = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="\n")
    header = [h.strip() for h in split_fields(next(lines, "").rstrip("\r\n"))]
    if not all(name in header for name in required):
        return
    for line_no, line in enumerate(lines, 1):
        raw = line.rstrip("\r\n")
        fields = split_fields(raw)
        if fields:
            yield (path, member, line_no, header, fields, raw)


def _record_reader(file_names: tuple[str, ...], required: tuple[str, ...]):
    def read(batches):
        cols = ["archive_path", "member", "line_no", "header", "fields", "raw"]
        rows = []
        for path, archive in open_archives(batches):
            for info in archive.infolist():
                if info.is_dir() or info.filename.rsplit("/", 1)[-1] not in file_names:
                    continue
                with archive.open(info) as stream:
                    for record in _records_of(path, info.filename, stream, required):
                        rows.append(record)
                        if len(rows) >= _BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=cols)
                            rows = []
        yield pd.DataFrame(rows, columns=cols)
    return read


def member_records(bundles: DataFrame, file_names: tuple[str, ...], required: tuple[str, ...]) -> DataFrame:
    """Data records of every member with one of the base names ``file_names`` whose header holds ``required``.

    One row per record: archive_path, member, line_no, the member's header,
    the record's fields as text, and its raw text.
    """
    return bundles.select("archive_path", "payload").mapInPandas(
        _record_reader(file_names, required), RECORD_SCHEMA)


def field(name: str) -> F.Column:
    """A record's field by header name; NULL when absent or empty."""
    pos = F.array_position(F.col("header"), name).cast("int")
    value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


ENROLMENT_COLUMNS = ("id_student", "code_module", "code_presentation")
SUBMISSION_COLUMNS = ("id_assessment", "id_student", "score")
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def archive_enrolment_text(bundles: DataFrame) -> DataFrame:
    """The enrolment fields of every ``studentInfo.csv`` member as text, columns found by header."""
    records = member_records(bundles, ("studentInfo.csv",), ENROLMENT_COLUMNS)
    return records.select("archive_path", "member", *[field(c).alias(c) for c in ENROLMENT_COLUMNS])


def archive_enrolments(bundles: DataFrame) -> DataFrame:
    """Typed enrolment rows from every ``studentInfo.csv`` member; an id that is no number is NULL."""
    return archive_enrolment_text(bundles).withColumn("id_student", F.col("id_student").try_cast("bigint"))


def parse_score(text: F.Column) -> tuple[F.Column, F.Column]:
    """(score, score_ok) from text: empty is NULL and fine; a non-number is NULL and not fine."""
    is_number = text.rlike(_DECIMAL)
    score = F.when(is_number, text.try_cast("double"))
    ok = text.isNull() | is_number
    return score, ok


def archive_submission_records(bundles: DataFrame) -> DataFrame:
    """Submission records of every ``studentAssessment.csv`` member with raw text kept."""
    records = member_records(bundles, ("studentAssessment.csv",), SUBMISSION_COLUMNS)
    score, ok = parse_score(field("score"))
    return records.select(
        "archive_path", "member", "line_no", "raw",
        field("id_assessment").try_cast("bigint").alias("id_assessment"),
        field("id_student").try_cast("bigint").alias("id_student"),
        score.alias("score"), ok.alias("score_ok"))


def archive_submissions(bundles: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Typed submissions from every ``studentAssessment.csv`` member.

    Lines whose score is not a number get score NULL and score_ok false;
    when ``quarantine_dir`` is given they are written there with their raw
    text. The archives are then parsed once: the records are staged beside
    the quarantine folder and both outputs are read from the staged copy.
    """
    records = archive_submission_records(bundles)
    if quarantine_dir is not None:
        staged_dir = quarantine_dir.rstrip("/") + "_parsed"
        records.write.mode("overwrite").parquet(staged_dir)
        records = bundles.sparkSession.read.parquet(staged_dir)
        (records.where(~F.col("score_ok"))
         .select("archive_path", "member", "line_no", "raw")
         .write.mode("overwrite").parquet(quarantine_dir))
    return records.select("archive_path", "member", "id_assessment", "id_student",
                          "score", "score_ok")
