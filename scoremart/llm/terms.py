"""Search terms of texts: runs of ASCII letters, digits if wanted, and all characters beyond ASCII."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from scoremart.llm.words import text_bytes


def _table(digits: bool) -> np.ndarray:
    """What each byte becomes in a term: letters A-Z in lower case; 0 for bytes between terms."""
    table = np.zeros(256, np.uint8)
    kept = [*range(97, 123), *range(128, 256), *(range(48, 58) if digits else ())]
    table[kept] = kept
    table[65:91] = range(97, 123)
    return table


class TermSplitter:
    """Cuts a column of texts into terms, with one dictionary entry for each distinct one."""

    def __init__(self, digits: bool):
        self.table = _table(digits)

    def __call__(self, column: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Distinct terms, the number of each term in order, and each text's first term with an end more.

        A null text has no term. The column's texts should stay below 2 GB together.
        """
        data, offsets = text_bytes(column)
        data = self.table[data]
        inside = data > 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        breaks = offsets[(offsets > 0) & (offsets < len(data))]  # no term runs from one text into the next
        first[breaks] = inside[breaks]
        last[breaks - 1] = inside[breaks - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        # Terms and what lies between them alternate in one array over the same bytes.
        edges = np.column_stack([starts, ends]).ravel().astype(np.int32)
        runs = pa.StringArray.from_buffers(max(0, len(edges) - 1), pa.py_buffer(edges), pa.py_buffer(data))
        terms = runs.take(pa.array(np.arange(0, len(runs), 2))).dictionary_encode()
        return terms.dictionary, terms.indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)
