"""Corpus operators on small rows made up for the tests, odd ones included, against plain Python."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoremart.llm import (
    chat, components, dedup, language, language_model, mixing, near_dedup, packing, quality, sharding, surrogates,
)
from scoremart.llm.words import WordHasher

WORDS = "river stone cloud amber violet meadow lantern copper orchard thunder".split()


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def near_copy(text):
    return text.replace(text.split()[40], "changed", 1)


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, empty and very long texts, ties, a repeated row, clashing extra columns."""
    base = prose(1)
    rows = [(1, base, "a"), (2, base, "b"), (3, near_copy(base), "a"), (4, None, None), (5, "", "b"),
            (6, prose(2, 60_000), "c"), (7, prose(3), "a"), (7, prose(3), "a"), (None, "one two", None), (8, " \n\t", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumns({c: F.lit("mine") for c in ("shard", "key", "size", "class_id", "kept", "n_tokens")})


def test_every_operator_takes_odd_rows_and_empty_tables(spark, docs):
    size, path = F.coalesce(F.octet_length("text"), F.lit(0)), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([(1, 1), (None, 0), (4, None)], "doc_id long, quality int")
    langs = docs.withColumn("lang", F.lit(None).cast("string"))
    operators = {
        "shards": lambda d: sharding.histogram_shards(d, 4, size),
        "mixture": lambda d: mixing.plan_mixture(d, size, mixing.cycled_weights()),
        "copies": dedup.mark_copies,
        "near": near_dedup.near_duplicates,
        "quality": lambda d: quality.judge(d, quality.train_rules(d, labels)),
        "language": lambda d: d.select(language.predict_language(F.col("text"), language.train_network(
            langs.where("doc_id < 0")))),
        "surrogates": lambda d: surrogates.replace_personal_data(d, b"k"),
        "scores": lambda d: language_model.score_documents(d, d),
        "packing": lambda d: packing.pack_documents(d, path).where("start = 0"),
    }
    for name, apply in operators.items():
        assert apply(docs).count() == docs.count(), name
        assert apply(docs.limit(0)).count() == 0, name


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["a bb  a", "", None, "bb\x0ba", "x" * 600_000 + " a"]
    hashes, ends = WordHasher()(pa.array(texts))
    assert np.diff(ends).tolist() == [3, 0, 0, 2, 2]
    assert hashes[0] == hashes[2] == hashes[4] == hashes[6] and hashes[1] == hashes[3]


def test_copies_and_near_copies_share_a_class(docs):
    exact = {r.doc_id: r for r in dedup.mark_copies(docs).collect()}
    assert (exact[1].keep_id, exact[1].group_size, exact[1].kept) == (2, 2, False)
    assert exact[4].keep_id == 5 and exact[5].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert dedup.drop_copies(docs).count() == 7
    near = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert near[1] == near[2] == near[3] == 1 and near[7] == 7 and near[6] == 6


@pytest.mark.parametrize("block, leaders", [(1024, 256), (20, 1)])
def test_every_link_of_a_large_group_counts(spark, monkeypatch, block, leaders):
    monkeypatch.setattr(near_dedup, "BLOCK", block)  # the smaller one deals a band into many groups
    monkeypatch.setattr(near_dedup, "LEADERS", leaders)
    # Made-up edits of one text, most pairs of which are just too different to be linked.
    rng = random.Random(2)
    base, texts = [f"w{rng.randrange(10**6)}" for _ in range(200)], []
    for _ in range(150):
        words = list(base)
        for at in rng.sample(range(200), 3):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(base[:60] * k) for k in (3, 4, 5, 9)]  # passages repeated within a text
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = near_dedup.rarity_table(rows)
    weighed = [near_dedup.weigh(found, rarity) for found in next(near_dedup._texts(iter([pa.array(texts)])))]
    lowest = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if near_dedup.weighted_jaccard(weighed[a], weighed[b]) >= 0.8:
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if x == high else x for x in lowest]
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(rows).collect()} == dict(enumerate(lowest))


def test_one_of_each_class_is_kept_whatever_its_id(spark):
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (5, prose(4)),
            (7, prose(5)), (6, near_copy(prose(5))), (None, prose(5))]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(
        [(0, prose(1)), (0, prose(2)), (5, prose(3)), (5, prose(4)), (6, near_copy(prose(5)))])


def test_directory_splits_buckets_over_capacity():
    counts = {i: 3 for i in range(16)} | {5: 100}
    directory = dedup.grow_directory(counts, 4, 10)
    depth = len(directory).bit_length() - 1
    held = {}
    for prefix, n in counts.items():
        held.setdefault(directory[prefix >> (4 - depth)], []).append(n)
    assert all(sum(ns) <= 10 or ns == [100] for ns in held.values())


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 50: 40}


def test_shards_are_even_and_slots_gapless(spark):
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    rows = sharding.histogram_shards(frame, 7, F.lit(10), part_bytes=1000).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert len(by_shard) == 7 and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) <= 1.03 * min(map(len, by_shard.values()))


def test_mixture_targets_and_quotas():
    assert mixing.targets([100, 100], [5, 1], 1.5, 2) == [200, 100]
    dealt = mixing.split_quotas([30, 7, 0], 5, 1)
    assert dealt.sum(0).tolist() == [30, 7, 0] and set(dealt.sum(1)) <= {7, 8}


def test_chat_text_reads_back(spark):
    texts = [r"<|end|> <\|x [INST]", "</s>", r"<\\|role|>", "", None]
    turns = spark.createDataFrame([(1, i, "assistant" if i else "user", t) for i, t in enumerate(texts)],
                                  "conv_id long, turn int, role string, text string")
    row = chat.format_conversations(turns).select(
        "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [t.text for t in row.turns] == [t or "" for t in texts]
    assert row.loss == "".join(t or "" for t in texts[1:]) and row.formatted.count("<|role|>") == 2


def test_rules_find_what_marks_bad_rows():
    rng = np.random.default_rng(0)
    x = {"noise": rng.random(900), "share": rng.random(900)}
    bad = x["share"] > 0.8
    rules = quality.learn_rules(x, bad)
    caught = np.any([quality._covers(rule, x) for rule in rules], axis=0)
    assert (caught == bad).mean() > 0.97 and quality.learn_rules(x, np.zeros(900, bool)) == []


def test_language_is_learned(spark):
    # Two made-up languages with syllables of their own.
    make = lambda seed, parts: " ".join("".join(random.Random(seed * 99 + i).choices(parts, k=3)) for i in range(60))
    kinds = {"xx": ["ba", "no", "ri"], "yy": ["sch", "ung", "keit"]}
    rows = [(make(i, parts), lang) for lang, parts in kinds.items() for i in range(80)]
    net = language.train_network(spark.createDataFrame(rows[:60] + rows[80:140], "text string, lang string"))
    tested = spark.createDataFrame(rows[60:80] + rows[140:] + [("12 !", None)], "text string, lang string")
    got = tested.select("lang", language.predict_language(F.col("text"), net).alias("p")).collect()
    assert all(r.p.lang == (r.lang or "und") for r in got)


def test_many_copies_leave_room_for_other_languages(spark):
    # Made-up texts; each of the copied ones alone would fill the sample.
    rows = [(f"copied {i}", "xx") for i in range(5) for _ in range(50)] + [(f"other {i}", "yy") for i in range(40)] + [("rare", "zz")]
    chosen = language.training_rows(spark.createDataFrame(rows, "text string, lang string"), 20).collect()
    langs = [r.lang for r in chosen]
    assert len({r.text for r in chosen}) == 20 and [langs.count(x) for x in ("xx", "yy", "zz")] == [5, 14, 1]


def test_cards_are_found_next_to_other_numbers():
    # Test card numbers, not real ones.
    for text, cards in {"4111 1111 1111 1111 12/27": ["4111 1111 1111 1111"], "4111111111111111 123": ["4111111111111111"],
                        "item 2 4111111111111111": ["4111111111111111"], "4111 1111 1111 1112": [],
                        "4111-1111-1111-1111 5500 0000 0000 0004": ["4111-1111-1111-1111", "5500 0000 0000 0004"]}.items():
        assert [text[a:b] for a, b, kind, _ in surrogates.find_entities(text) if kind == "card"] == cards


def test_surrogates_are_consistent_distinct_and_typed(spark):
    # All personal data here is made up.
    text = "Frau Anna Keller, anna@web.example, +1 (394) 555-4006, 4111 1111 1111 1111. Keller pays."
    rows = spark.createDataFrame([(1, text), (2, "write to ANNA@web.example"), (3, "4111111111111112 stays")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows, b"k").collect()}
    assert not any(x in out[1] for x in ("Anna", "Keller", "anna@", "4006", "4111 1111 1111 1111")) and out[3] == "4111111111111112 stays"
    family, mail = out[1].split(",")[0].split()[2], out[1].split(", ")[1]
    assert out[1].endswith(f"{family} pays.") and out[2] == f"write to {mail}"
    card = out[1].split(", ")[3][:19].replace(" ", "")
    assert surrogates.luhn_valid(card) and len(card) == 16
    many = spark.range(400).select(F.lit("name").alias("kind"), F.concat(F.lit("person"), F.col("id").cast("string")).alias("value"))
    again = {(r.kind, r.value): r.attempt for r in surrogates.collisions(many, b"k").collect()}
    names = {surrogates.surrogate("name", f"person{i}", b"k", again.get(("name", f"person{i}"), 0)) for i in range(400)}
    assert len(names) == 400


def test_packed_ids_are_the_tokenizers_own(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's 42% DONE... <|endoftext|>! É́é", "", None, prose(4, 5000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(rows, path, length=256).orderBy("sequence_id", "offset").collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = b"".join(p.tokens for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]


def test_recurrent_model_learns_and_its_probabilities_add_up():
    stream = np.tile([0, 1, 2, 3], 2000)
    model = language_model.RecurrentModel(end=3)
    before = model.score(np.array([0, 1, 2, 3]), np.array([0, 4]))[0]
    model.train(stream, steps=150)
    assert model.score(np.array([0, 1, 2, 3]), np.array([0, 4]))[0] > before / 4
    every = np.arange(language_model.KNOWN + 1)
    logs, _ = model.log_probs(np.repeat(np.ones((1, model.size), np.float32), len(every), 0), every)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-3)


def test_recurrent_model_learns_from_all_documents(spark):
    # Thousands of copies of one made-up text beside another; the model has to know both.
    rows = [("red green blue",)] * 6000 + [("one two three four",)] * 3000
    docs = spark.createDataFrame(rows, "text string").repartition(4)
    tested = spark.createDataFrame([(1, "red green blue"), (2, "one two three four")], "doc_id long, text string")
    scores = [r.score for r in language_model.score_documents(tested, docs).collect()]
    assert min(scores) > -1
