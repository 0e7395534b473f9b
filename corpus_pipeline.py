"""From raw documents to coded token ids: each stage reads what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import language, mixture, phrase_index, shingle_join, token_store
from loadlens.llm.jobs import held_out
from loadlens.llm.staging import Workspace
from loadlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that can be given one of the labelled languages; those without letters go."""
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify_language(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its 5-word shingles."""
    work = Workspace(spark, "shingle-join")
    groups = shingle_join.similar_documents(spark, docs, work=work)
    copies = Workspace(spark, "copies").lookup(groups.where("component_id <> doc_id").select("doc_id"), "doc_ids")
    work.close()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no 10-word passage of a benchmark item."""
    work = Workspace(spark, "phrase-index")
    found = phrase_index.find_phrases(spark, docs, read_table(spark, sf_dir, "benchmark"), work=work)
    leaks = Workspace(spark, "leaks").lookup(found.where(F.size("matches") > 0).select("doc_id"), "doc_ids")
    work.close()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixture.mixed_documents(spark, docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the files of coded token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_store.token_digests(spark, token_store.write_tokens(spark, docs, tokenizer, Workspace(spark, "tokens").path))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark_passages", without_benchmarks),
    ("source_mix", mixed_sources),
    ("token_ids", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    work, docs = Workspace(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
