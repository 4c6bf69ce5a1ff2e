"""From raw documents to a training mix: quality, copies, near copies, benchmark leaks, source weights.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the columns it was given.
``run`` writes every stage's result to the shared checkpoint folder before the next one reads it.
Documents without an id can't be named by a decision on ids: near-duplicate and leak stages keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import held_out, read_corpus, written
from marketlake.llm.decontaminate import find_leaks
from marketlake.llm.exact_dedup import mark_copies
from marketlake.llm.mixing import mixed_documents
from marketlake.llm.near_dedup import near_duplicate_classes
from marketlake.llm.quality import THRESHOLD, learn_quality, quality_score


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels outside the held-out fold."""
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out())
    model = learn_quality(docs.where(~held_out()), labels)
    return docs.where(quality_score(model, docs["text"]) >= THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text.  A row stored twice under one id is one document and stays."""
    marked = mark_copies(docs.select("doc_id", "text", F.xxhash64("text").alias("print")))
    others = written(marked.where("not kept").select(F.col("doc_id").alias("_id"), F.col("print").alias("_print")).distinct(), "copies")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_print"))
    return docs.join(others, same, "left_anti")


def _without(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    return docs.join(written(ids.distinct(), label), "doc_id", "left_anti").select(docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    others = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return _without(docs, others, "near-copies")


def unleaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_corpus(spark, tables_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id"), "leaks")


def weighted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents drawn, some of them twice, so that sources meet their target words."""
    return mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("benchmark leaks", unleaked_documents),
    ("source mix", weighted_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
