"""Named jobs over the landed tables: each applies one operator to a whole table.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.llm import (collision_search, filter_audit, language, mixture, pieces, quality, secret_scan, simhash,
                          token_store, topk, toxicity, warc)
from climstar.llm.tables import holdout_fold
from climstar.sources.tables import read_table


def _vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """query_id, rank, vec_id, score: the 5 best matches of every 50th embedding, in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every document, read back from the binary files it was written to."""
    return token_store.store_and_read_ids(read_table(spark, tables_dir, "documents"),
                                          _vocabulary("word_bpe_49k.json", tokenizers), end_id=2)


def encoded_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """doc_id, piece_ids, n_pieces, round_trip of every document."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"),
                                   _vocabulary("piece_bpe_32k.model", tokenizers))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans.

    Spans read kind:start:end in code points, in order of their start.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.train_secret_tagger(docs))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "model")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with small sources lifted and large ones thinned, in a global random order."""
    return mixture.mix_sources(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint, component_id of every document: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score of every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(holdout_fold("doc_id") != 0))
    return language.identify_languages(docs, model).select(
        "doc_id", F.coalesce(holdout_fold("doc_id") == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of every page, read back from its archive."""
    return warc.archive_and_read_pages(read_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted, passages of every document; a fifth of the ids is never learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    learned = [t.where(holdout_fold("doc_id") != 0) for t in (docs, labels)]
    model = toxicity.train_toxicity_model(*learned)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(holdout_fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score", "predicted", "passages")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs proven on the labelled ones."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """query_id, rank, vec_id, score: about the 20 nearest embeddings of every 20th one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return collision_search.nearest_neighbours(vectors, "vec_id % 20 = 0", k=20)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes at every place in every order, source by source."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
