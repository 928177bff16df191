"""Prepare a text corpus for training: from raw documents to piece ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes every stage's result and reads it again for the next, so a lost executor
repeats at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from climstar.llm import language, mixture, pieces, secret_scan, simhash
from climstar.llm.tables import stored
from climstar.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that language identification cannot place: those without letters."""
    return language.keep_recognised(docs, language.train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, radius=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    return secret_scan.redact_secrets(docs, secret_scan.train_secret_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources reach their target shares, in random order."""
    return mixture.mix_sources(docs).drop("copy")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixture", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table: doc_id, piece_ids, n_pieces, round_trip."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
