"""Each operator applied to the tables of a folder, reduced to a table of checkable results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.llm import (
    byte_pairs, chat, dedup, divergence, language, language_model, mixing, near_dedup, packing, quality, search, sharding,
    surrogates,
)
from scoremart.llm.storage import shipped
from scoremart.llm.words import WORD_PATTERN


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of 24 shards of near-equal bytes each document goes to, and its slot there."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.document_key().alias("key"))
    return sharding.histogram_shards(docs, 24, F.col("size"), F.col("key")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture weighted 5, 2, 1, ... by source takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    size = F.regexp_count("text", F.lit(WORD_PATTERN))
    return mixing.plan_mixture(docs, size, mixing.cycled_weights()).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and loss text, read back from its formatted text."""
    formatted = chat.format_conversations(turns)
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the row that stays of those with the same text."""
    return dedup.mark_copies(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass fixed length and repetition limits and the learned rules."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality.train_rules(docs, _table(spark, tables_dir, "labels"))
    judged = quality.judge(docs, rules).select("doc_id", "counts.*", "rejected_by")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"),
                         "rejected_by")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in training sequences of 4096 ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    net = language.train_network(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), net).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10-probability by word counts and by the recurrent model, trained on four fifths."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _held_out(5, 1).alias("held_out"))
    return language_model.score_documents(docs, docs.where("not held_out"))


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: bytes = b"scoremart") -> DataFrame:
    """All documents with surrogates for personal data. Set a secret ``key`` of your own for real use."""
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms set a source apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    vocabulary = shipped(spark, byte_pairs.BytePairs(ranks))
    ids = _table(spark, tables_dir, "documents").select("doc_id", byte_pairs.encode(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_pairs.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
