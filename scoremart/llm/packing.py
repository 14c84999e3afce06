"""Packing by concatenate and cut: documents' token ids in fixed windows with no padding between.

The first pass tokenises every text and keeps, for each document, how many ids precede
it in its partition. Prefix sums over the partitions' totals turn that into a global
offset, and the second pass cuts each document at the window edges it crosses.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.llm.storage import stored
from scoremart.llm.words import slices

# A word that ends in plain marks splits there into two pieces that tokenise alone to the same ids.
PIECES = r"^(?P<head>.*[\p{L}\p{N}])(?P<tail>[.,;:!?%&*#$]+)$"
PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
BATCH_BYTES, RUN_WORDS = 12 << 20, 1 << 17


def _pick(ids: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of ``ids`` in a row, and where each starts, with one end offset more."""
    lengths = (starts[1:] - starts[:-1])[picks]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(starts[picks] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class PieceTokenizer:
    """Token ids of separate pieces of text, quicker for plain lower-case words.

    Normalising and splitting leave such a word whole, so it goes straight to the model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spell(chr(i))[0][0] for i in range(0xDF, 0x100)}  # the model's letters for each byte

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids in a row, and where each piece starts, with one end offset more."""
        ids, ends = array("I"), array("q", [0])
        for at in range(0, len(pieces), 20_000):  # few at once as Python strings, which take much memory
            part = pieces.slice(at, 20_000)
            plain = pc.match_substring_regex(part, PLAIN_WORD)
            words = iter("\n".join(part.filter(plain).to_pylist()).translate(self.spelling).split("\n"))
            others = iter(self.tokenizer.encode_batch_fast(
                part.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False))
            for is_word in plain.to_pylist():
                ids.extend([t.id for t in self.model.tokenize(next(words))] if is_word else next(others).ids)
                ends.append(len(ids))
        return np.array(ids, np.uint32), np.array(ends, np.int64)


def token_ids(tokenizer: PieceTokenizer, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one run of texts after the other, their ids in a row and where each text starts.

    Each distinct piece of ``texts`` is tokenised once.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words, ends = split.flatten().dictionary_encode(), np.cumsum([0, *pc.list_value_length(split).to_pylist()])
    del split
    # The names of special tokens are only such in lower case, so words that may hold one keep their case.
    distinct = pc.if_else(pc.match_substring(words.dictionary, "<|"), words.dictionary, pc.ascii_lower(words.dictionary))
    parts = pc.extract_regex(distinct, PIECES)
    pieces = pa.concat_arrays([pc.coalesce(pc.struct_field(parts, "head"), distinct),
                               pc.fill_null(pc.struct_field(parts, "tail"), "")]).dictionary_encode()
    ids, bounds = _pick(*tokenizer(pieces.dictionary), pieces.indices.to_numpy().reshape(2, -1).T.ravel())
    bounds, picks = bounds[::2], words.indices.to_numpy()
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + RUN_WORDS, "right")) - 1)
        found, starts = _pick(ids, bounds, picks[ends[at]:ends[end]])
        yield found, starts[ends[at:end + 1] - ends[at]]
        at = end


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        done = 0
        for texts in slices(batch["text"], BATCH_BYTES):
            held.append(batch.slice(done, len(texts)))
            done += len(texts)
            if sum(b.nbytes for b in held) >= BATCH_BYTES:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Stored (doc_id, part, before, tokens): little-endian 32-bit ids, each text's followed by ``end_id``.

    ``before`` counts the ids of earlier rows in partition ``part``. A null text is empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, tokenizer = TaskContext.get().partitionId(), 0, PieceTokenizer(tokenizer_path)
        for batch in _joined(batches):
            done = 0
            for ids, starts in token_ids(tokenizer, batch["text"]):
                n = len(starts) - 1
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(n + 1)
                tokens = pa.Array.from_buffers(pa.binary(), n, [
                    None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, n), pa.array(np.full(n, part, np.int32)),
                    pa.array(before + starts[:-1]), tokens], names=["doc_id", "part", "before", "tokens"])
                done += n
                before += len(ids)
            pa.default_memory_pool().release_unused()  # the JVM shares the executor's memory

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, part int, before bigint, tokens binary"), "tokens", compression="zstd")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Pieces of documents in windows of ``length`` ids; only the last window can be short.

    Columns: doc_id, start (the document's ids before the piece), length, doc_tokens,
    sequence_id, offset (in its window), tokens (the piece's ids). Every row of ``docs``,
    repeated ones and those with a null id or text included, ends in ``end_id`` and so has
    a piece. The order of documents is that of the scan. Other columns are ignored.
    """
    tokens = tokenise(docs, tokenizer_path, end_id).withColumn(
        "doc_tokens", F.octet_length("tokens").cast("long").__truediv__(4).cast("long"))
    # One row for each input partition: a table as small as the list of tasks.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))
    window = lambda at: F.floor(at / length).cast("long")
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(
        window(F.col("first")), window(F.col("first") + F.col("doc_tokens") - 1))))
    edge = F.col("sequence_id") * length
    start = F.greatest(edge - F.col("first"), F.lit(0))
    piece = F.least(edge + length - F.col("first"), F.col("doc_tokens")) - start
    return cut.select(
        "doc_id", start.alias("start"), piece.alias("length"), "doc_tokens", "sequence_id",
        (F.col("first") + start - edge).alias("offset"),
        F.substring("tokens", (start * 4 + 1).cast("int"), (piece * 4).cast("int")).alias("tokens"))
