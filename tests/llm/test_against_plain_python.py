"""Chat formatting and the exact-copy index against plain loops over made-up rows."""

import hashlib
import random
import time
from itertools import groupby

from scoremart.llm import chat, dedup


def plain_format(turns):
    """The formatted text and loss spans of (role, text) turns that hold no control strings."""
    out, spans = "", []
    for role, same in groupby(turns, key=lambda turn: turn[0]):
        out += chat.ROLE + role + chat.TEXT
        for i, (_, text) in enumerate(same):
            out += chat.NEXT if i else ""
            if role == "assistant":
                spans.append((len(out) + 1, len(text)))
            out += text
        out += chat.END
    return out, spans


def test_long_and_short_conversations(spark):
    rng = random.Random(3)
    talks = {n: [(rng.choice(("user", "assistant", "")), rng.choice(("", "ok", "a\U0001F600b", "two words"))) for _ in range(n)]
             for n in (1, 2, 3, 255, 256, 257, 1500)}
    rows = [(n, at, *turn) for n, turns in talks.items() for at, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: (r.formatted, [tuple(s) for s in r.loss_spans]) for r in chat.format_conversations(table).collect()}
    assert got == {n: plain_format(turns) for n, turns in talks.items()}


def test_time_does_not_grow_with_the_square_of_the_turns(spark):
    def seconds(n):
        turns = spark.range(n).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "'hello' AS text")
        began = time.monotonic()
        assert len(chat.format_conversations(turns).first().loss_spans) == n // 2
        return time.monotonic() - began

    seconds(1000)
    assert seconds(40_000) < 10  # over a minute if an array were copied for every turn


def test_index_of_many_small_buckets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, "", "x" * rng.randrange(40), f"text {rng.randrange(200)}"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = dedup.build_index(docs, capacity=500)
    assert index.select("bucket").distinct().count() > 10
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in dedup.mark_copies(docs, index).collect()}
    assert got == expected


def test_directory_of_many_buckets_is_quick():
    began = time.monotonic()
    directory = dedup.grow_directory({p: 1 + p % 7 for p in range(1 << 18)}, 18, 8)
    assert len(set(directory)) > 1 << 16 and time.monotonic() - began < 10
