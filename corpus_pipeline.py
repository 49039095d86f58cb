"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before it kept, written as Parquet and read
again.  All but the last return the columns of ``documents``.

Run it with ``run(spark, folder)``, where the folder holds ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredq.llm import decontaminate, language, lines, packing, similarity
from caredq.llm.jobs import tokenizer_file
from caredq.llm.stored import stored, without
from caredq.sources.warehouse import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    return name + "_" * max(map(len, docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go."""
    lang, score = free_name(docs, "lang"), free_name(docs, "score")
    found = language.identify(docs, language.learn(docs), lang_into=lang, score_into=score)
    return found.where(F.col(lang) != language.UNDETERMINED).drop(lang, score)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines found in three or more documents stay in one of them only."""
    return lines.drop_repeated_lines(
        docs, lines_into=free_name(docs, "lines"), dropped_into=free_name(docs, "dropped")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near copies, one row: the one with the smallest id.

    Ids can be missing or repeated, so rows are told apart by numbers of their own."""
    row = free_name(docs, "row")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    classes = similarity.link_similar(docs, row).select(F.col("doc_id").alias(row), "component_id")
    classes = stored(classes.join(docs.select(row, "doc_id"), row), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    kept = classes.groupBy("component_id").agg(first)
    return without(docs, stored(classes.join(kept, row, "left_anti").select(row), "copies"), row).drop(row)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which a twentieth or more is benchmark text go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), into=free_name(docs, "hits"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
