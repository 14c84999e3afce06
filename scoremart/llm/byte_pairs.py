"""Byte-level BPE token ids of whole texts, and texts from their ids.

A segment tree over the byte positions of a piece holds, for every position, the rank of
the pair that starts there; its root is the leftmost pair of least rank. A merge changes the
pairs of three positions, each in logarithmic time. The trees of many pieces are kept side by
side in arrays and take each merge together.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoremart.llm.words import slices, text_bytes

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How texts are split before merging; no token crosses two matches.
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
          rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
ONE_PIECE = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"  # a simple case that need not be split
NONE = np.iinfo(np.int64).max
CELLS = 1 << 17  # leaves of the trees that are merged together
BATCH_BYTES = 4 << 20  # text that is encoded, or ids that are decoded, at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ids of a rank file with one line ``<base64 of the bytes> <id>`` for each token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


class BytePairs:
    """A byte-level vocabulary: ``ranks`` gives each token's id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        self.tokens, self.size = pa.array(tokens, pa.binary()), len(tokens) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[t[:i]] * self.size + ranks[t[i:]]): number for t, number in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
        """Rank and position of each pair as one number; NONE if the two tokens do not merge."""
        pair = left * self.size + right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (left >= 0), (self.merged[found] << bits) | at, NONE)

    def _merge(self, token: np.ndarray, bits: int) -> None:
        """Merge the tokens of each row of ``token`` as far as they go; places left empty are -1.

        Rows have 2**bits places, of which the first and those after the text are -1.
        """
        rows, width = token.shape
        token = token.reshape(-1)
        after, before = np.arange(len(token)) + 1, np.arange(len(token)) - 1
        tree = np.full((rows, 2 * width), NONE)
        grid = token.reshape(rows, width)
        tree[:, width:-1] = self._keys(grid[:, :-1], grid[:, 1:], np.arange(width - 1), bits)
        for level in range(bits - 1, -1, -1):
            n = 1 << level
            np.minimum(tree[:, 2 * n:4 * n:2], tree[:, 2 * n + 1:4 * n:2], out=tree[:, n:2 * n])
        tree = tree.reshape(-1)
        roots = np.flatnonzero(tree[1::2 * width] < NONE) * 2 * width
        while len(roots):
            best = tree[roots + 1]
            here = (roots >> 1) + (best & (width - 1))
            gone, left = after[here], before[here]
            right = after[gone]
            token[here], token[gone] = best >> bits, -1
            after[here], before[right] = right, here
            changed = np.concatenate([gone, left, here])
            node, base = (changed & (width - 1)) + width, np.tile(roots, 3)
            tree[base + node] = np.concatenate([
                np.full(len(gone), NONE), self._keys(token[left], token[here], left & (width - 1), bits),
                self._keys(token[here], token[right], here & (width - 1), bits)])
            for _ in range(bits):
                node >>= 1
                children = base + 2 * node
                tree[base + node] = np.minimum(tree[children], tree[children + 1])
            roots = roots[tree[roots + 1] < NONE]

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece, none of which is empty."""
        whole = pc.index_in(pieces.cast(pa.binary()), self.tokens).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pieces)
        lengths = np.diff(offsets)
        counts = np.ones(len(pieces), np.int64)
        todo = np.flatnonzero(np.isnan(whole)) if whole.dtype.kind == "f" else np.zeros(0, np.int64)
        bits = np.ceil(np.log2(lengths[todo] + 2)).astype(np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for b in np.unique(bits).tolist():
            group, width = todo[bits == b], 1 << b
            for at in range(0, len(group), max(1, CELLS // width)):
                part = group[at:at + max(1, CELLS // width)]
                token, n = np.full((len(part), width), -1), lengths[part]
                inside = np.arange(width - 1) < n[:, None]
                where = (offsets[part][:, None] + np.arange(width - 1))[inside]
                token[:, 1:][inside] = self.bytes[data[where]]
                self._merge(token, b)
                left = token >= 0
                counts[part] = left.sum(1)
                found.append((part, token[left]))
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.zeros(ends[-1], np.uint32)
        single = np.setdiff1d(np.arange(len(pieces)), todo, assume_unique=True)
        ids[ends[single]] = whole[single]
        for part, tokens in found:
            n = counts[part]
            ids[np.repeat(ends[part] - np.cumsum(n) + n, n) + np.arange(len(tokens))] = tokens
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


def _spans(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The column's texts cut where a match of PIECES always begins, and each text's first span with an end more.

    Those places are before and after a white-space character that a visible one follows (a
    space stays with what follows), and between an ASCII letter and a punctuation mark. So each
    span can be split by itself, and most are a single piece.
    """
    data, offsets = text_bytes(column)
    white, visible, letter, mark = np.zeros((4, 256), bool)
    white[[32, *range(9, 14)]] = True
    visible[[*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True  # never part of white space
    letter[[*range(65, 91), *range(97, 123)]] = True
    mark[list(b".,;:!?")] = True
    cuts = np.zeros(len(data) + 1, bool)
    if len(data):
        before = white[data[:-1]] & visible[data[1:]]
        before[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # what follows is another text
        cuts[:-2] = before
        cuts[1:-1] |= before & (data[:-1] != 32) | letter[data[:-1]] & mark[data[1:]]
    cuts[offsets] = True
    edges = np.flatnonzero(cuts)
    spans = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))
    return spans, np.searchsorted(edges, offsets)


def _take(lists: pa.ListArray, picks: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One list for each range of ``picks`` between two ``bounds``: the picked lists in a row."""
    taken = lists.take(picks)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy())])
    return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), taken.flatten())


def encode_texts(vocabulary: BytePairs, column: pa.Array) -> pa.ListArray:
    """The ids of each text in ``column``. Each distinct word and piece is encoded once."""
    import regex
    spans, firsts = _spans(column)
    spans = spans.dictionary_encode()
    single = pc.match_substring_regex(spans.dictionary, ONE_PIECE)
    split = regex.compile(PIECES).findall
    found = [split(span) for span in spans.dictionary.filter(pc.invert(single)).to_pylist()]
    whole = spans.dictionary.filter(single)
    pieces = pa.concat_arrays([whole, pa.array([p for f in found for p in f], pa.string())]).dictionary_encode()
    ends = np.concatenate([np.arange(len(whole) + 1), len(whole) + np.cumsum([len(f) for f in found], dtype=np.int64)])
    by_span = _take(vocabulary.encode_pieces(pieces.dictionary), pieces.indices, ends)
    order = np.argsort(~single.to_numpy(zero_copy_only=False), kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return _take(by_span, pa.array(number[spans.indices.to_numpy()]), firsts)


def _as_bytes(lists: pa.ListArray) -> pa.Array:
    """Each list of 32-bit ids as its little-endian bytes."""
    ids = lists.flatten().to_numpy().astype("<u4", copy=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]) * 4
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])


def encode(text: Column, vocabulary: Callable[[], BytePairs]) -> Column:
    """The token ids of ``text`` as little-endian 32-bit integers in a row; none for a null or empty text.

    ``vocabulary`` gives the ``BytePairs`` inside tasks, as from ``storage.shipped``. Names of special tokens are ordinary text.
    """
    @F.arrow_udf("binary")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary()
        for column in columns:
            parts = [_as_bytes(encode_texts(known, part)) for part in slices(column, BATCH_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
            pa.default_memory_pool().release_unused()  # the JVM shares the executor's memory

    return ids(text)


def decode(ids: Column, vocabulary: Callable[[], BytePairs]) -> Column:
    """The bytes that token ids from ``encode`` stand for; null stays null."""
    @F.arrow_udf("binary")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary()
        for column in columns:
            yield decode_ids(known, column)
            pa.default_memory_pool().release_unused()

    return texts(ids)


def decode_ids(vocabulary: BytePairs, column: pa.Array) -> pa.Array:
    """The bytes of each text in a column of ids."""
    filled, parts, at = column.fill_null(b""), [], 0
    edges = np.frombuffer(filled.buffers()[1], np.int32)[filled.offset:filled.offset + len(filled) + 1].astype(np.int64)
    while at < len(filled):
        end = max(at + 1, int(np.searchsorted(edges, edges[at] + BATCH_BYTES, "right")) - 1)
        ids = np.frombuffer(filled.buffers()[2], "<u4", (edges[end] - edges[at]) // 4, edges[at]) if edges[end] > edges[at] else []
        tokens = vocabulary.tokens.take(pa.array(ids, pa.uint32()))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy())])[(edges[at:end + 1] - edges[at]) // 4]
        data = tokens.buffers()[2] if len(tokens) else pa.py_buffer(b"")
        parts.append(pa.Array.from_buffers(pa.binary(), end - at, [None, pa.py_buffer(ends.astype(np.int32)), data]))
        at = end
    decoded = pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
    return pc.if_else(column.is_valid(), decoded, pa.scalar(None, pa.binary())) if column.null_count else decoded
