"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table; it is written as
Parquet before the next one reads it. All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.llm import dedup, mixing, near_dedup, packing, quality
from scoremart.llm.storage import stored
from scoremart.llm.words import WORD_PATTERN


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no rule learned from the ``labels`` table rejects."""
    rules = quality.train_rules(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return quality.judge(docs, rules).where("rejected_by is null").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each exact text."""
    return dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in mixed order, those of underweighted sources up to twice, none left out.

    As every source stays whole, one above its target keeps more than its weight;
    ``mixing.source_shares`` tells how much.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN))
    return mixing.mix(docs, size, mixing.cycled_weights(), least=1.0)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 token ids, by the vocabulary in TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
