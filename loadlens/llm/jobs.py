"""Corpus jobs over a folder of tables: each reads whole tables and returns what its operator made of them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import language, line_dedup, mixture, phrase_index, quality, rule_forest, shingle_join, token_alignment, token_store, vector_forest, web_archive, whitening
from loadlens.llm.staging import Workspace
from loadlens.sources.tables import read_table


def held_out() -> Column:
    """True for the fifth of the documents that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def token_ids(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids as coded files and read each document's place, length and checksum back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = token_store.write_tokens(spark, read_table(spark, sf_dir, "documents"), tokenizer, Workspace(spark, "tokens").path)
    return token_store.token_digests(spark, folder)


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors of one label."""
    return vector_forest.link_vectors(spark, read_table(spark, sf_dir, "embeddings"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return shingle_join.similar_documents(spark, read_table(spark, sf_dir, "documents"), shingle_join.JoinParams(percent=85, n=4))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in a 10-word passage of a benchmark item, and the items."""
    found = phrase_index.find_phrases(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit, items = phrase_index.covered(F.col("matches")), phrase_index.matched_items(F.col("matches"))
    return found.select("doc_id", "n_words", hit.cast("long").alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Package the pages as web archives and describe every record read back; a revisit has its response's payload."""
    files = web_archive.write_archives(spark, read_table(spark, sf_dir, "pages"), Workspace(spark, "archives").path)
    read = web_archive.read_archives(spark, files)
    records = Workspace(spark, "records").save(read.select(
        "page_id", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"), "record_type", "refers_to"), "records")
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("of_bytes"), F.col("digest").alias("of_digest"))
    return records.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("bytes", "of_bytes").alias("payload_bytes"), F.coalesce("digest", "of_digest").alias("payload_digest"), "record_type", "refers_to")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes."""
    mix = mixture.mix_sources(spark, read_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document that an earlier line repeats, up to a tenth of their words."""
    return line_dedup.deduplicate_lines(spark, read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, by a model that learns from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").where(~held_out())
    model = quality.fit_quality(docs.join(labels, "doc_id"))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The figures of the quality rules for every document, and whether it is kept."""
    judged = rule_forest.judge_documents(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document."""
    return token_alignment.align_tokens(spark, read_table(spark, sf_dir, "documents"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the first 32 directions of all vectors, a row for each direction."""
    white = whitening.whiten(read_table(spark, sf_dir, "embeddings"))
    each = white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("k", "way"))
    return each.select("vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "way.whitened", "way.explained", "identity_error")
