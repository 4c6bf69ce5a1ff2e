"""The corpus pipeline stage by stage, and whole, on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from marketlake.session import scratch_path

WORDS = [f"w{i}" for i in range(2000)]


@pytest.fixture(scope="module")
def tables(spark):
    """Documents 0-199 are good, 200-239 bad; then copies, near copies, documents with a test item, and odd rows."""
    rng = random.Random(21)

    def sentence(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    texts = {i: sentence(80) for i in range(200)}
    texts |= {i: "$$$ ".join(rng.choice(WORDS) for _ in range(80)) for i in range(200, 240)}
    items = {i: sentence(30) for i in range(4)}
    texts |= {300 + i: texts[i].replace("w", "W", 3) for i in range(5)}
    texts |= {310 + i: texts[10 + i].rsplit(" ", 2)[0] for i in range(5)}
    texts |= {320 + i: f"{sentence(40)} {items[i]} {sentence(40)}" for i in range(4)}
    rows = [(i, t, f"s{i % 3}", i) for i, t in texts.items()] + [(None, sentence(80), None, None)]
    folder = scratch_path(spark, "pipeline-tables")
    spark.createDataFrame(rows, "doc_id long, text string, source string, class_id long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(240)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def after(spark, tables, stage):
    """What one stage leaves of all documents: their ids, and the dropped ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert left.columns == docs.columns
    kept = Counter(r["doc_id"] for r in left.select("doc_id").collect())
    return kept, {r["doc_id"] for r in docs.select("doc_id").collect()} - set(kept)


@pytest.mark.parametrize("stage, dropped", [
    ("quality", set(range(200, 240))), ("exact copies", set(range(5))), ("near copies", set(range(300, 305)) | set(range(310, 315))),
    ("benchmark leaks", set(range(320, 324)))])
def test_stage_drops_only_its_documents(spark, tables, stage, dropped):
    kept, gone = after(spark, tables, stage)
    assert gone == dropped and set(kept.values()) == {1}


def test_whole_pipeline(spark, tables):
    left = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect())
    out = set(range(200, 240)) | set(range(5)) | set(range(310, 315)) | set(range(320, 324))
    assert not out & set(left) and max(left.values()) <= 2
    assert sum(left.values()) == pytest.approx(1.5 * (len(range(5, 200)) + 5 + 1), rel=0.05)
