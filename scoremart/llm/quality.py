"""Learned decision lists that reject low-quality documents.

Sequential covering learns ordered threshold rules from measured statistics of
labelled documents; the list is applied to any table as one Spark CASE expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.words import WordHasher, shingles, text_bytes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?\"'()[]{}=+/\\~^_@"

Condition = tuple[str, str, float]
Rule = list[Condition]


def _measure(hasher: WordHasher, flags: np.ndarray, column: pa.Array) -> pa.Array:
    hashes, ends = hasher(column)
    data, offsets = text_bytes(column)
    out = np.zeros((len(COUNTS), len(column)), np.int64)
    for i in range(len(column)):
        text, words = data[offsets[i]:offsets[i + 1]], hashes[ends[i]:ends[i + 1]]
        kinds = np.bincount(flags[text], minlength=8)
        lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
        repeated = 0
        if len(words) > 3:
            _, which, times = np.unique(shingles(words, 3), return_inverse=True, return_counts=True)
            found = times[which] > 1
            if found.any():
                covered = np.zeros(len(words), bool)
                for k in range(3):
                    covered[k:len(found) + k] |= found
                repeated = int(covered.sum())
        out[:, i] = (len(words), kinds[2:].sum(), kinds[3], len(lines) - len(set(lines)),
                     repeated, len(lines), kinds[4], kinds[5])
    return pa.StructArray.from_arrays([pa.array(row) for row in out], names=COUNTS)


def text_counts(text: Column) -> Column:
    """Statistics of each whole text as one struct of longs; null counts as empty.

    n_words; word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in a
    run of three words that occurs twice or more; n_lines: lines with a word; n_capitals:
    ASCII capitals; n_marks: other ASCII marks that prose uses sparingly.
    """
    # 0 white space, 1 continuation byte, then one class for each kind of character
    flags = np.full(256, 2, np.uint8)
    flags[0x80:0xC0] = 1
    flags[[32, 9, 10, 11, 12, 13]] = 0
    flags[list(SYMBOLS)], flags[65:91], flags[list(MARKS)] = 3, 4, 5

    @F.arrow_udf(", ".join(f"{c} bigint" for c in COUNTS).join(("struct<", ">")).replace(" bigint", ":bigint"))
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for column in columns:
            yield _measure(hasher, flags, column)

    return measure(text)


def ratios(counts: Column) -> dict[str, Column]:
    """What the rules test: shares that do not depend on a text's length, and the length."""
    words, chars, lines = (F.greatest(counts[c], F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {
        "words": counts["n_words"].cast("double"), "word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words, "duplicate_lines": counts["n_dup_lines"] / lines,
        "repeated_words": counts["n_repeat_words"] / words, "capitals": counts["n_capitals"] / chars,
        "marks_per_word": counts["n_marks"] / words,
    }


def _covers(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), bool)
    for name, side, cut in rule:
        out &= x[name] > cut if side == ">" else x[name] <= cut
    return out


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition of the highest information gain until only bad rows are left."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (inside & ~bad).any() and (inside & bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, chosen = 1e-9, None
        for name, values in x.items():
            for cut in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65)[1:-1])):
                for side, kept in ((">", values > cut), ("<=", values <= cut)):
                    kept = kept & inside
                    p1, n1 = (kept & bad).sum(), (kept & ~bad).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0
                    if gain > best:
                        best, chosen = gain, ((name, side, float(cut)), kept)
        if chosen is None:
            break
        rule.append(chosen[0])
        inside = chosen[1]
    return rule


def _widen(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Move each threshold to the middle of the gap between what it takes in and leaves out."""
    out = []
    inside = _covers(rule, x) & bad
    for name, side, cut in rule:
        low, high = x[name][x[name] <= cut], x[name][x[name] > cut]
        if side == ">":
            high = x[name][inside]
        else:
            low = x[name][inside]
        out.append((name, side, float((low.max() + high.min()) / 2) if len(low) and len(high) else cut))
    return out


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95,
                min_rows: int = 3, most_conditions: int = 4) -> list[Rule]:
    """Ordered rules for ``bad`` rows by sequential covering.

    Each rule grows on two thirds of the rows still uncovered and is pruned on the other
    third to its most precise start. A rule below ``min_precision`` there is dropped, so that good
    documents are left alone; learning stops when that happens with each third in turn.
    Without bad rows there is no rule.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    fold = failed = 0
    while failed < 3:
        third = np.arange(len(bad)) % 3 == fold
        grown = left & ~third
        rule = _grow({k: v[grown] for k, v in x.items()}, bad[grown], most_conditions) if bad[grown].any() else []
        best: tuple[float, int, Rule] | None = None
        for k in range(1, len(rule) + 1):
            hit = _covers(rule[:k], x) & left & third
            p = int((hit & bad).sum())
            score = (p + 1) / (int(hit.sum()) + 2)  # Laplace, so that a large clean cover wins
            if p >= min_rows and p >= min_precision * hit.sum() and (best is None or score > best[0]):
                best = (score, p, rule[:k])
        if best is None:
            fold, failed = (fold + 1) % 3, failed + 1
            continue
        failed = 0
        rules.append(_widen(best[2], {k: v[left] for k, v in x.items()}, bad[left]))
        left &= ~_covers(rules[-1], x)
    return rules


def rule_expression(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """The number, from 1, of the first rule that rejects a row, as an ordered CASE; else null."""
    out = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        test = F.lit(True)
        for name, side, cut in rules[number - 1]:
            test = test & (columns[name] > cut if side == ">" else columns[name] <= cut)
        out = F.when(test, F.lit(number)).otherwise(out)
    return out


def train_rules(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[Rule]:
    """Learn from documents (doc_id, text) with a non-null ``quality`` label, 0 meaning bad.

    At most ``most_rows`` labelled rows, chosen by a hash of their id, are used; that bounds
    what is sent to the driver. Without labels there are no rules, and nothing is rejected.
    """
    sample = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most_rows))
    counted = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
               .select("doc_id", "quality", text_counts(F.col("text")).alias("counts")))
    columns = ratios(F.col("counts"))
    table = counted.select("doc_id", "quality", *(c.alias(k) for k, c in columns.items())).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    values = {k: table[k].to_numpy() for k in columns}
    return learn_rules(values, table["quality"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``counts`` and ``rejected_by``, the first rule that hits (null: kept).

    They replace columns of those names. A null text is measured as empty.
    """
    counted = docs.withColumn("counts", text_counts(F.col("text")))
    return counted.withColumn("rejected_by", rule_expression(rules, ratios(F.col("counts"))))
