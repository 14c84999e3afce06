"""Scoring documents with a gated recurrent language model.

The network predicts a word's class and then the word in its class, both from a state
carried through the whole document. It knows the most frequent words; all others form one
more class, in which a word's share follows its exact count in the training documents. So
every text has a proper probability, whatever words it holds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.storage import shipped, stored
from scoremart.llm.words import WordHasher, slices

END = 0x5EED  # stands for the end of a text among the words' hashes
CLASSES, MEMBERS = 32, 64
KNOWN = CLASSES * MEMBERS  # the class after the last one holds all other words
TABLE_ROWS = 1 << 18
STREAM = 1_000_000  # words that a task trains on, more or less
LOG10 = float(np.log(10))


def _tokens(column: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """All texts' word hashes, each text closed by END, and where each starts, with an end more."""
    words, ends = hasher(column)
    return np.insert(words, ends[1:], np.uint64(END)), ends + np.arange(len(ends))


def count_words(docs: DataFrame) -> DataFrame:
    """Stored (word, count) over all texts of ``docs``: hashes of words in lower case, and of the end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            words, counts = np.unique(_tokens(batch["text"], hasher)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

    counted = docs.select("text").mapInArrow(count, "word bigint, count bigint")
    return stored(counted.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def frequent_words(counts: DataFrame, most: int = TABLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order and counts of the most frequent words: all above the count that keeps them at ``most``."""
    low, rows = 0, 0
    for row in counts.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).limit(most).collect():
        rows += row.n
        if rows > most:
            low = row["count"]
            break
    table = counts.where(F.col("count") > low).toArrow()
    words, times = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(words)
    return words[order], times[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(z: np.ndarray, at: tuple[np.ndarray, np.ndarray], errors: bool) -> np.ndarray:
    """Log-softmax of the rows of ``z`` at ``at``; with ``errors``, ``z`` becomes its loss's gradient."""
    z -= z.max(1, keepdims=True)
    logs = z[at]
    np.exp(z, out=z)
    sums = z @ np.ones(z.shape[1], z.dtype)
    if errors:
        z /= sums[:, None]
        z[at] -= 1
    return logs - np.log(sums)


class RecurrentModel:
    """A gated recurrent unit over word numbers with a class-factored softmax.

    Word number KNOWN means any word outside the vocabulary; ``end`` is the end's number,
    which is also the input before the first word.
    """

    def __init__(self, end: int, size: int = 24, seed: int = 3):
        rng, self.end, self.size = np.random.default_rng(seed), end, size
        scaled = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.params = {"input": scaled(KNOWN + 1, 3 * size), "state": scaled(size, 3 * size),
                       "class": scaled(size, CLASSES + 1), "class_bias": np.zeros(CLASSES + 1, np.float32),
                       "word": scaled(CLASSES, size, MEMBERS), "word_bias": np.zeros((CLASSES, MEMBERS), np.float32)}

    def step(self, words: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        x, s, n = self.params["input"][words], h @ self.params["state"], self.size
        gates = _sigmoid(x[:, :2 * n] + s[:, :2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * s[:, 2 * n:])
        return new + keep * (h - new), keep, reset, new, s[:, 2 * n:]

    def log_probs(self, h: np.ndarray, words: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each word after its state; with ``grads``, also the loss's gradient by state."""
        p, kinds = self.params, words // MEMBERS
        error, back = h @ p["class"] + p["class_bias"], None
        out = _softmax(error, (np.arange(len(words)), kinds), grads is not None)
        if grads is not None:
            grads["class"], grads["class_bias"] = h.T @ error, error.sum(0)
            grads["word"], grads["word_bias"] = np.zeros_like(p["word"]), np.zeros_like(p["word_bias"])
            back = error @ p["class"].T
        order = np.argsort(kinds.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(bounds)):
            mine = order[bounds[k]:bounds[k + 1]]
            states = h[mine]
            error = states @ p["word"][k] + p["word_bias"][k]
            out[mine] += _softmax(error, (np.arange(len(mine)), words[mine] % MEMBERS), grads is not None)
            if grads is not None:
                grads["word"][k], grads["word_bias"][k] = states.T @ error, error.sum(0)
                back[mine] += error @ p["word"][k].T
        return out, back

    def train(self, stream: np.ndarray, streams: int = 64, window: int = 16, steps: int = 1200, rate: float = 0.01) -> None:
        """Backpropagation through ``window`` steps at a time; the state goes on to the next window.

        ``stream``: word numbers of documents in a row, each closed by ``end``, where the state starts anew.
        """
        length = len(stream) // streams
        if length < 2:
            return
        window = min(window, length - 1)
        data, n = stream[:length * streams].reshape(streams, length), self.size
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        h, at = np.zeros((streams, n), np.float32), 0
        for step in range(1, steps + 1):
            if at + window >= length:
                at, h = 0, np.zeros_like(h)
            trace, states = [], []
            for t in range(window):
                words = data[:, at + t]
                before = h * (words != self.end)[:, None]
                h, *gates = self.step(words, before)
                trace.append((words, before, *gates))
                states.append(h)
            grads: dict[str, np.ndarray] = {}
            _, back = self.log_probs(np.concatenate(states), data[:, at + 1:at + window + 1].T.ravel(), grads)
            grads["input"], grads["state"] = np.zeros_like(self.params["input"]), np.zeros_like(self.params["state"])
            carried, by_input = np.zeros_like(h), np.empty((window * streams, 3 * n), np.float32)
            for t in reversed(range(window)):
                words, before, keep, reset, new, inner = trace[t]
                g = back[t * streams:(t + 1) * streams] + carried
                g_new = g * (1 - keep) * (1 - new * new)
                g_keep = g * (before - new) * keep * (1 - keep)
                g_reset = g_new * inner * reset * (1 - reset)
                np.concatenate([g_keep, g_reset, g_new], 1, out=by_input[t * streams:(t + 1) * streams])
                g_state = np.concatenate([g_keep, g_reset, g_new * reset], 1)
                grads["state"] += before.T @ g_state
                carried = (g * keep + g_state @ self.params["state"].T) * (words != self.end)[:, None]
            seen = np.concatenate([words for words, *_ in trace])
            order = np.argsort(seen, kind="stable")
            distinct, firsts = np.unique(seen[order], return_index=True)
            grads["input"][distinct] = np.add.reduceat(by_input[order], firsts)
            at += window
            pace = rate * min(1.0, 2 - 2 * step / steps)
            for k, g in grads.items():
                g = np.clip(g / (streams * window), -1, 1)
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                self.params[k] -= pace * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)

    def train_once(self, stream: np.ndarray, rate: float, streams: int = 256, window: int = 16, least: int = 150) -> None:
        """Train on the whole of ``stream``, again and again if that takes fewer than ``least`` steps."""
        steps = max(1, -(-len(stream) // (streams * window)))
        # The start is repeated to fill the last window, so no word is left out.
        self.train(np.resize(stream, streams * (steps * window + 1)), streams, window, max(steps, least), rate)

    def score(self, words: np.ndarray, starts: np.ndarray, together: int = 1024, window: int = 8192) -> np.ndarray:
        """Natural log-probability of each whole text; ``words`` holds all texts, from ``starts`` on.

        Texts of similar length run side by side. Each keeps its state from one window, of about
        ``window`` words in all of them, to the next.
        """
        lengths, out, n = np.diff(starts), np.zeros(len(starts) - 1), self.size
        order = np.argsort(-lengths, kind="stable")
        # Both gates are (1 + tanh(x / 2)) / 2, so their weights are halved once.
        halves = np.repeat(np.float32([0.5, 1]), [2 * n, n])
        by_input, by_state = self.params["input"] * halves, self.params["state"] * halves
        for first in range(0, len(order), together):
            group = order[first:first + together]
            begin, size = starts[group], lengths[group]
            live = len(group) - np.searchsorted(size[::-1], np.arange(size[0]), "right")  # longer texts come first
            h, last = np.zeros((len(group), n), np.float32), np.full(len(group), self.end)
            states, targets, owners, waiting = [], [], [], 0
            for t, m in enumerate(live.tolist()):
                h, x = h[:m], by_input.take(last[:m], 0)
                s = h @ by_state
                gates = np.tanh(x[:, :2 * n] + s[:, :2 * n])
                gates += 1
                gates *= 0.5
                new = np.tanh(x[:, 2 * n:] + gates[:, n:] * s[:, 2 * n:])
                h = new + gates[:, :n] * (h - new)
                last = words[begin[:m] + t]
                states.append(h)
                targets.append(last)
                owners.append(group[:m])
                waiting += m
                if waiting >= window or t + 1 == len(live):
                    logs, _ = self.log_probs(np.concatenate(states), np.concatenate(targets))
                    out += np.bincount(np.concatenate(owners), logs, len(out))
                    states, targets, owners, waiting = [], [], [], 0
        return out


def _average(learned: DataFrame, size: int) -> np.ndarray:
    """The mean of the parameters that tasks send in slices (part, sums), weighted by their tokens.

    The last of the ``size`` + 1 sums is that of the weights.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["part", "sums"])

    rows = learned.repartition(16, "part").mapInArrow(add, "part int, sums binary").collect()
    total = np.concatenate([np.frombuffer(r.sums) for r in sorted(rows, key=lambda r: r.part)] or [np.zeros(0)])
    return total[:size] / total[size] if len(total) and total[size] else np.zeros(0)


def train_model(docs: DataFrame, words: np.ndarray, counts: np.ndarray, total: int,
                rounds: int = 4) -> tuple[RecurrentModel, np.ndarray]:
    """A model and the number of each word in ``words`` for it, trained on all of ``docs``, which have ``total`` tokens.

    In each round, every task trains a copy of the model on about ``STREAM`` tokens, and the
    copies' parameters are averaged. A small corpus is gone through several times.
    """
    numbers = np.full(len(words) + 1, KNOWN)
    top = np.argsort(-counts, kind="stable")[:KNOWN]
    numbers[top] = np.arange(len(top))
    end = int(np.searchsorted(words, np.uint64(END)))
    if numbers[end] == KNOWN and len(top):  # the end always has a number
        numbers[end], numbers[top[-1]] = numbers[top[-1]], KNOWN
    model = RecurrentModel(int(numbers[end]))
    table = docs.sparkSession.sparkContext.broadcast((words, numbers))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, numbers), hasher, at = table.value, WordHasher(fold_case=True), 0
        for batch in batches:
            for part in slices(batch["text"]):
                tokens, starts = _tokens(part, hasher)
                found = numbers[_find(words, tokens)].astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((at + np.arange(len(part))) % rounds, pa.int32()),
                     pa.array([found[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())], names=["round", "words"])
                at += len(part)

    numbered = stored(docs.select("text").mapInArrow(number, "round int, words binary"), "numbered-words")
    size, n_tasks = sum(v.size for v in model.params.values()), max(1, round(total / rounds / STREAM))
    for now in range(rounds):
        current = shipped(docs.sparkSession, model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine, seen, held, waiting = current(), 0, [], 0
            for batch in itertools.chain(batches, [None]):
                for text in batch["words"].to_pylist() if batch else [None]:
                    if text is not None:
                        held.append(text)
                        waiting += len(text) // 2
                    if waiting >= 2 * STREAM or text is None and waiting:
                        mine.train_once(np.frombuffer(b"".join(held), np.uint16).astype(np.int64), 0.01 / (1 + now))
                        seen, held, waiting = seen + waiting, [], 0
            if seen:
                sums = np.append(np.concatenate([v.ravel() for v in mine.params.values()]).astype(float), 1) * seen
                parts = np.array_split(sums, 64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(64), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], names=["part", "sums"])

        mean = _average(numbered.where(F.col("round") == now).select("words").repartition(n_tasks).mapInArrow(learn, "part int, sums binary"), size)
        if len(mean):
            ends = np.cumsum([v.size for v in model.params.values()])[:-1]
            model.params = {k: x.reshape(v.shape).astype(np.float32)
                            for (k, v), x in zip(model.params.items(), np.split(mean, ends))}
    return model, numbers


def _find(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Where each token is in the sorted ``words``; their length if it is not."""
    at = np.searchsorted(words, tokens)
    return np.where(words[np.minimum(at, len(words) - 1)] == tokens, at, len(words)) if len(words) else at


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text, with n_tokens, n_known, train_tokens, base_score and score.

    The new columns replace any of those names.

    Tokens are words in lower case (A-Z) and one end; null text counts as empty. base_score is
    the text's log10-probability by smoothed counts of the ``training`` documents, n_known its
    tokens that occur there, and score its log10-probability by the recurrent model.
    """
    counts = count_words(training)
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    words, times = frequent_words(counts)
    model, numbers = train_model(training, words, times, total)
    common = numbers[:-1] < KNOWN
    # Counts left for the words outside the network's vocabulary, with room for one never seen.
    rest = total - int(times[common].sum()) + 0.5 * (distinct - int(common.sum()) + 1)
    table = shipped(docs.sparkSession, (words, np.log10(times + 0.5), numbers, model))

    @F.arrow_udf("struct<n:bigint,known:bigint,logs:double,net:double,rare:bigint,rare_logs:double,others:array<bigint>>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, logs, numbers, model = table()
        logs, hasher = np.append(logs, 0.0), WordHasher(fold_case=True)
        for column in columns:
            parts = [_tokens(part, hasher) for part in slices(column)]
            tokens = np.concatenate([t for t, _ in parts] or [np.zeros(0, np.uint64)])
            starts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(s) for _, s in parts] or [[]]))]).astype(np.int64)
            where = _find(words, tokens)
            number = numbers[where]
            per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[starts])
            other = where == len(words)
            bounds = np.concatenate([[0], np.cumsum(per_text(other))]).astype(np.int32)
            yield pa.StructArray.from_arrays([
                pa.array(np.diff(starts)), pa.array(per_text(~other)), pa.array(per_text(logs[where])),
                pa.array(model.score(number, starts) / LOG10), pa.array(per_text(number == KNOWN)),
                pa.array(per_text(logs[where] * (number == KNOWN))),
                pa.ListArray.from_arrays(bounds, tokens[other].view(np.int64))],
                names=["n", "known", "logs", "net", "rare", "rare_logs", "others"])

    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c.lower() not in results]
    scored = stored(docs.select(F.struct(F.lit(0), *(docs[c] for c in kept if c.lower() != "text")).alias("row"),
                                score(F.col("text")).alias("s"))
                    .withColumn("at", F.monotonically_increasing_id()), "scores")
    # Words too rare for the table get their exact counts by a join.
    looked_up = (scored.select("at", F.explode("s.others").alias("word")).join(counts, "word", "left")
                 .groupBy("at").agg(F.count("count").alias("known"),
                                    F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs")))
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    joined = scored.join(looked_up, "at", "left")
    return joined.select(
        *(F.col("row")[c].alias(c) for c in kept if c.lower() != "text"), F.col("s.n").alias("n_tokens"),
        (F.col("s.known") + more("known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("s.logs") + more("logs") - F.col("s.n") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("s.net") + F.col("s.rare_logs") + more("logs") - F.col("s.rare") * float(np.log10(rest))).alias("score"))
