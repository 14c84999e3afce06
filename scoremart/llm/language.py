"""Language identification by a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes; the
highest response of each filter in a window feeds a softmax over the languages.
Training and prediction are plain numpy. Bytes are one-hot, so a filter is a table
of weights by position and byte, and a convolution is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremart.llm.storage import stored
from scoremart.llm.words import slices, text_bytes

WIDTHS = (2, 3, 4)
N_CODES = 128
UNDETERMINED = "und"


def byte_codes() -> np.ndarray:
    """A code for each byte: letters without case, one for other ASCII, then bytes of other scripts."""
    codes = np.zeros(256, np.int32)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[0x80:0xC0] = np.arange(27, 91)
    codes[0xC0:] = 91 + (np.arange(0xC0, 256) & 31)
    return codes


def windows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' byte codes cut into rows of ``length``, and each text's first row with an end more.

    The last window of a text is filled up with code 0; an empty text has one such window.
    """
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    firsts = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // length)))])
    out = np.zeros(firsts[-1] * length, np.uint8)
    codes = byte_codes().astype(np.uint8)[data]
    for i, first in enumerate(firsts[:-1]):
        out[first * length:first * length + sizes[i]] = codes[offsets[i]:offsets[i + 1]]
    return out.reshape(-1, length), firsts


class ByteConvNet:
    """Multi-width byte filters, max pooling over the window and a softmax."""

    def __init__(self, labels: list[str], length: int = 256, filters: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.labels, self.length = labels, length
        self.params = {f"conv{w}": rng.normal(0, 0.3, (w, N_CODES, filters)).astype(np.float32) for w in WIDTHS}
        self.params["out"] = rng.normal(0, 0.1, (len(WIDTHS) * filters, len(labels))).astype(np.float32)
        self.params["bias"] = np.zeros(len(labels), np.float32)

    def _responses(self, x: np.ndarray, w: int) -> np.ndarray:
        """Filter responses by position, window and filter."""
        table, n = self.params[f"conv{w}"], x.shape[1] - w + 1
        return sum(table[k].take(x.T[k:k + n], axis=0) for k in range(w))

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01,
              seed: int = 2) -> None:
        """Adam on the cross-entropy of windows ``x`` (rows of byte codes) with label numbers ``y``."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            xb, yb = x[rows], y[rows]
            where, pooled = {}, []
            for w in WIDTHS:
                z = self._responses(xb, w)
                where[w] = z.argmax(0)
                pooled.append(np.take_along_axis(z, where[w][None], 0)[0])
            hidden = np.concatenate(pooled, 1)
            probs = _softmax(hidden @ self.params["out"] + self.params["bias"])
            probs[np.arange(batch), yb] -= 1
            probs /= batch
            grads = {"out": hidden.T @ probs, "bias": probs.sum(0)}
            back = probs @ self.params["out"].T
            for i, w in enumerate(WIDTHS):
                n_filters = where[w].shape[1]
                part = back[:, i * n_filters:(i + 1) * n_filters]
                grad = np.zeros_like(self.params[f"conv{w}"])
                for k in range(w):  # only the position of the highest response learns
                    np.add.at(grad[k], (xb[np.arange(batch)[:, None], where[w] + k], np.arange(n_filters)), part)
                grads[f"conv{w}"] = grad
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.params[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def predictor(self) -> WindowPredictor:
        return WindowPredictor(self)


class WindowPredictor:
    """The trained network with filter rows of neighbouring bytes added up beforehand."""

    def __init__(self, net: ByteConvNet):
        self.length, self.out, self.bias = net.length, net.params["out"], net.params["bias"]
        pair = lambda w, k: (net.params[f"conv{w}"][k][:, None] + net.params[f"conv{w}"][k + 1][None]).reshape(
            N_CODES * N_CODES, -1)
        self.two, self.three, self.four, self.last = pair(2, 0), pair(3, 0), (pair(4, 0), pair(4, 2)), net.params["conv3"][2]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Log-probabilities of the labels for each window."""
        out = []
        for at in range(0, len(x), 64):  # stays in the processor's cache
            codes = np.ascontiguousarray(x[at:at + 64].T).astype(np.int32)
            pairs = codes[:-1] * N_CODES + codes[1:]
            pooled = [self.two.take(pairs, axis=0).max(0),
                      (self.three.take(pairs[:-1], axis=0) + self.last.take(codes[2:], axis=0)).max(0),
                      (self.four[0].take(pairs[:-2], axis=0) + self.four[1].take(pairs[2:], axis=0)).max(0)]
            out.append(np.log(_softmax(np.concatenate(pooled, 1) @ self.out + self.bias) + 1e-12))
        return np.concatenate(out)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def training_rows(labelled: DataFrame, most_rows: int) -> DataFrame:
    """About ``most_rows`` different texts of ``labelled`` (text, lang), as many of each language as far as it has them.

    Every language has at least one. Rows without a language or a letter are left out.
    """
    marked = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("text", "lang", F.xxhash64("text").alias("mark")))
    different = stored(marked.select("lang", "mark").distinct(), "labelled-texts")
    sizes = stored(different.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    # Of a large language, a share of the marks with texts to spare is ranked, not all in one task.
    place = F.pmod("mark", F.lit(1 << 30)) / (1 << 30)
    ranked = (different.join(F.broadcast(sizes), "lang").where(place * F.col("n") < 2 * most_rows)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(place, "mark"))))
    chosen = ranked.orderBy("rank", "mark", "lang").limit(max(most_rows, sizes.count())).select("lang", "mark")
    return (marked.join(F.broadcast(chosen), ["lang", "mark"]).dropDuplicates(["lang", "mark"])
            .orderBy("mark", "lang").select("text", "lang"))


def train_network(labelled: DataFrame, most_rows: int = 4000, windows_each: int = 8,
                  length: int = 256) -> ByteConvNet | None:
    """A network trained on ``labelled`` (text, lang), or None if no row has a language and a letter.

    Uses ``training_rows``, and of each at most ``windows_each`` evenly spaced windows of
    ``length`` bytes, which are all that reaches the driver. That bounds training only;
    prediction reads all.
    """
    def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                cut, _ = windows(batch["text"].slice(at, 1), length)
                chosen = cut[np.unique(np.linspace(0, len(cut) - 1, windows_each).astype(int))]
                yield pa.record_batch({"lang": batch["lang"].slice(at, 1), "windows": pa.array([chosen.tobytes()])})

    rows = training_rows(labelled, most_rows).mapInArrow(cut_rows, "lang string, windows binary").toArrow()
    if not len(rows):
        return None
    langs = rows["lang"].to_pylist()
    net = ByteConvNet(sorted(set(langs)), length)
    x, y = [], []
    for codes, lang in zip(rows["windows"].to_pylist(), langs):
        x.append(np.frombuffer(codes, np.uint8).reshape(-1, length))
        y += [net.labels.index(lang)] * len(x[-1])
    net.train(np.concatenate(x), np.asarray(y))
    return net


def predict_language(text: Column, net: ByteConvNet | None) -> Column:
    """A struct (lang, score) for each whole text: the mean log-probability over all its
    windows, weighted by the letters in each.

    A text that is null or has no letter gives ``und`` with score 0; so does every text
    when there is no network.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor, labels = net.predictor(), pa.array(net.labels)
        for column in columns:
            best, score = [], []
            for part in slices(column):
                cut, firsts = windows(part, net.length)
                filled = (cut != 0).sum(1, keepdims=True) + 1e-6  # a nearly empty last window says little
                logs = np.add.reduceat(predictor(cut) * filled, firsts[:-1]) / np.add.reduceat(filled, firsts[:-1])
                probs = _softmax(logs)
                best.append(probs.argmax(1))
                score.append(probs.max(1))
            yield pa.StructArray.from_arrays(
                [labels.take(pa.array(np.concatenate(best or [[]]).astype(np.int64))),
                 pa.array(np.concatenate(score or [[]]).astype(np.float64))], names=["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)
