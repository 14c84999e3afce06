"""Search, source comparison and byte-level tokens against plain Python, on rows made up for the tests."""

import math
import os
import pickle
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import functions as F

from scoremart.llm import byte_pairs, divergence, search, storage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYLLABLES = ["ba", "Ko", "ñi", "zu", "漢", "RÉ", "x1", "é"]


def made_up(seed, n):
    rng = random.Random(seed)
    return "".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 2))) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))


def terms(text, pattern):
    return Counter(re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_token_ids_equal_those_of_the_plain_library(spark, vocabulary):
    rng = random.Random(3)
    marks = "ab Cd  '\n\t\r\x0b\x1c\u0085  　é漢🙂12３'s're'LL.,;!?<|endoftext|>"
    texts = ["".join(rng.choice(marks) for _ in range(rng.randrange(50))) for _ in range(1500)]
    texts += ["", None, "a" * 3000, "ab" * 2000, " " * 40, "ends  ", " starts", made_up(1, 20_000)]
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
    held = storage.shipped(spark, byte_pairs.BytePairs(vocabulary))
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    out = rows.select("i", byte_pairs.encode(F.col("text"), held).alias("ids")).select(
        "i", "ids", byte_pairs.decode(F.col("ids"), held).alias("text")).collect()
    assert len(out) == len(texts)
    for row in out:
        text = texts[row.i] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.text) == text.encode()
    assert rows.limit(0).select(byte_pairs.encode(F.col("text"), held)).count() == 0


def test_broadcast_objects_need_no_package_on_executors(vocabulary):
    packed = cloudpickle.dumps(byte_pairs.BytePairs(vocabulary))
    assert len(pickle.loads(packed).pairs)
    load = "import pickle, sys; print(len(pickle.loads(sys.stdin.buffer.read()).pairs))"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    assert subprocess.run([sys.executable, "-c", load], input=packed, cwd="/", env=env, capture_output=True, check=True).stdout


def best_by_hand(docs, items, most):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counts = [(i, terms(t, pattern)) for i, t in docs if terms(t, pattern)]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            norm = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t, n in terms(text, pattern).items() if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scored)[:most])]
    return sorted(out, key=str)


@pytest.mark.parametrize("index_rows", [1_000_000, 7])
def test_search_finds_what_scoring_every_pair_finds(spark, monkeypatch, index_rows):
    monkeypatch.setattr(search, "INDEX_ROWS", index_rows)  # the smaller one takes the items in several blocks
    docs = [(i, made_up(i % 70, 5 + i % 40)) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "- ."), (None, made_up(3, 30)), (5, made_up(5, 10)), (903, made_up(9, 30_000))]
    items = [(1, made_up(500, 12)), (2, "ba BA ba"), (3, None), (4, "nowhere-found"), (None, "zu"), (2, "ñi")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("n", "terms", "item")})
    found = search.search(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"), 6)
    assert sorted((tuple(r) for r in found.collect()), key=str) == best_by_hand(docs, items, 6)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert search.search(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search.search(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def divergence_by_hand(docs, least, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = terms(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(found.keys())
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept}
        sources = {s: c for (at, s), c in counts.items() if at == lang}
        whole, shares = share(sum(sources.values(), Counter())), {s: share(c) for s, c in sources.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = sorted((-sum(far(shares[s][t], shares[o][t]) for t in kept), o) for o in sources if o != s)
            over = sorted((-far(shares[s][t], whole[t]), t) for t in kept if sources[s][t] and shares[s][t] > whole[t])
            for part, rows in (("pair", pairs), ("term", over[:top])):
                out += [(lang, s, part, item, -v, k + 1) for k, (v, item) in enumerate(rows)]
    return sorted(out)


@pytest.mark.parametrize("block", [1024, 3])
def test_divergence_equals_the_sum_over_all_terms(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    docs = [(made_up(i % 50, 25), ("xx", "yy")[i % 3 == 0], f"s{i % 7}") for i in range(200)]
    docs += [(None, "xx", "empty"), ("ba ko", None, None), ("", "zz", "a"), ("", "zz", "b"), ("ba", "xx", None), ("ba" * 40_000, "xx", "s1")]
    frame = spark.createDataFrame(docs, "text string, lang string, source string").withColumns({c: F.lit(1) for c in ("term", "p", "docs")})
    found = divergence.source_divergence(frame.repartition(5), 4, 5)
    assert sorted(tuple(r) for r in found.collect()) == divergence_by_hand(docs, 4, 5)
    assert divergence.source_divergence(frame.limit(0)).count() == 0
