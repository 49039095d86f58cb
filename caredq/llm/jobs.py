"""Corpus preparation jobs over a folder of tables.

Each takes a session and the folder holding the Parquet tables, applies one operator to
a whole table with its production settings, and returns one row per document (or per
piece, or per vector) with the outcome and digests of what is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredq.llm import (decontaminate, divergence, impacts, infill, language, lines, neighbours, packing, personal, quality,
                        similarity, substrings, suffixes)
from caredq.sources.warehouse import read_table


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, which items occur in it, and whether it counts as contaminated."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select("doc_id", hits.n_words.alias("n_words"), hits.n_hit.alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of each document, learned from four fifths of the labelled documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document has and loses because other documents repeat them, with a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes each document has and loses to 50-byte strings of earlier documents, with a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return suffixes.drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document has and loses to 13-word passages of earlier documents, with a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return substrings.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of shingles and the class of near copies it belongs to."""
    return similarity.link_similar(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_file())


def near_vector_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's number of near duplicates and the class it belongs to."""
    return neighbours.link_near(read_table(spark, sf_dir, "embeddings"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality and toxicity, and whether it is worth keeping."""
    return quality.rate(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of each document: how many spans of each kind, and where."""
    found = personal.find_personal(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("personal", lambda x: x["base"])
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(personal.listed(base), 256).alias("base_sha256"),
                        personal.listed("personal").alias("spans"))


def infill_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is reordered for learning to fill in its middle, with digests of the result and of the way back."""
    found = infill.reorder(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    form = F.col("infill")
    return found.select("doc_id", form.n.alias("n"), form.form.alias("form"), form.prefix.alias("prefix_chars"),
                        form.middle.alias("middle_chars"), F.sha2(form.output, 256).alias("output_sha256"),
                        F.sha2(infill.restored(), 256).alias("restored_sha256"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and which terms each of them favours."""
    return divergence.compare_sources(read_table(spark, sf_dir, "documents").select("text", "lang", "source"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth one, searched among all."""
    return impacts.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
