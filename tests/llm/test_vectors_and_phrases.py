"""Nearest neighbours, vector codes and collocations against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import codebooks, collocations, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, query string, id string"


def vectors_frame(spark, vectors, labels=None):
    """The columns query and id clash with names that the operators use."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], labels and labels[i], "q", "i") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def clustered(seed, n, size=16):
    random_state = np.random.default_rng(seed)
    centres = random_state.normal(size=(8, size))
    return (centres[random_state.integers(0, 8, n)] + random_state.normal(size=(n, size)) * 0.5).astype(np.float32)


def true_neighbours(vectors, query, k=10):
    away = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
    away[query] = np.inf
    return [(int(i), away[i]) for i in np.lexsort((np.arange(len(vectors)), away))[:k]]


def test_neighbours_are_found(spark):
    vectors = clustered(1, 3000)
    vectors[1000:2200] = vectors[1000]  # a hot bucket, larger than a block on one side
    found = defaultdict(list)
    for row in nearest.nearest_neighbours(vectors_frame(spark, vectors), F.col("vec_id") % 50 == 0).orderBy("query", "rank").collect():
        found[row["query"]].append((row["id"], row["distance"]))
        assert row["rank"] == len(found[row["query"]])
    assert set(found) == set(range(0, 3000, 50))
    assert found[1050] == [(i, 0.0) for i in range(1000, 1010)]
    hits = [len({i for i, _ in true_neighbours(vectors, q)} & {i for i, _ in rows}) / 10 for q, rows in found.items()]
    assert np.mean(hits) >= 0.9
    for query, rows in found.items():
        for other, distance in rows:
            assert distance == pytest.approx(np.linalg.norm(vectors[query].astype(float) - vectors[other].astype(float)), rel=1e-12, abs=0)


def test_few_and_odd_vectors(spark):
    odd = [[1, 0], [0, 1], None, [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 0], [3], [5, 5]]
    found = nearest.nearest_neighbours(vectors_frame(spark, odd), F.lit(True)).orderBy("query", "rank").collect()
    assert {r["query"] for r in found} == {0, 1, 7, 9}
    assert [(r["id"], r["distance"]) for r in found if r["query"] == 0] == [(7, 0.0), (1, 2 ** 0.5), (9, 41 ** 0.5)]
    assert nearest.nearest_neighbours(vectors_frame(spark, [None, None]), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(vectors_frame(spark, [[1, 2]]), F.lit(True)).count() == 0


def lloyd(vectors, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing everything."""
    scaled = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for points in np.split(scaled, 4, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            away = np.stack([((points - entry) ** 2).sum(1) for entry in book], axis=1)
            best = away.argmin(axis=1)
            for k in np.unique(best) if step < rounds else ():
                book[k] = points[best == k].sum(0) // (best == k).sum()
        codes.append(best)
        errors = errors + away.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors.tolist(), books


@pytest.mark.parametrize("scale", [1, 3000])
def test_codes_equal_plain_lloyd(spark, scale):
    vectors = clustered(2, 1500) * scale
    vectors[100:700] = vectors[5]
    codes, errors, books = lloyd(vectors)
    rows, found = codebooks.compress(vectors_frame(spark, vectors), keep=("label", "query"))
    rows = rows.orderBy("vec_id").collect()
    assert [r["code"] for r in rows] == codes and [r["error"] for r in rows] == errors
    assert all((a == b).all() for a, b in zip(found, books)) and rows[0]["query"] == "q"


def test_codes_of_odd_vectors(spark):
    odd = [[1, 2, 3, 4], None, [None, 1, 1, 1], [float("nan")] * 4, [float("-inf")] * 4, [1, 2, 3, 4], [7], [-0.0001] * 4]
    rows, books = codebooks.compress(vectors_frame(spark, odd))
    assert [(r["vec_id"], r["code"], r["error"]) for r in rows.orderBy("vec_id").collect()] == [(0, "00000000", 0), (5, "00000000", 0), (7, "02020202", 0)]
    assert [book[2].tolist() for book in books] == [[-1]] * 4
    rows, books = codebooks.compress(vectors_frame(spark, [None]))
    assert rows.count() == 0 and books == []


def test_nodes_cover_all_points():
    points = np.floor(clustered(3, 900, 4) * 1024).astype(np.int64)
    order, nodes = codebooks.cover_tree(points)
    assert sorted(order) == list(range(900))
    for centre, radius, low, high, first, last in nodes:
        away = ((points[order[low:high]] - points[order[centre]]) ** 2).sum(1)
        assert away.max() == radius and low <= centre < high
        assert radius == 0 or (nodes[first:last, 3] - nodes[first:last, 2]).sum() == high - low


def counted_phrases(rows, least, most):
    """Collocations by counting every phrase of up to four words."""
    counts, lower = defaultdict(Counter), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        total = sum(n for phrase, n in seen.items() if len(phrase) == 1)
        phrases = {phrase: n for phrase, n in seen.items() if len(phrase) > 1 and n >= least}
        inside = {phrase[i:j] for phrase, n in phrases.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                  if j - i < len(phrase) and 100 * n >= 80 * seen[phrase[i:j]]}
        ranked = []
        for phrase in phrases.keys() - inside:
            a = seen[phrase]
            score, _, left, right = min((2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def phrase_rows(seed, texts):
    """Made-up texts of few words and set phrases, with odd separators."""
    choice = random.Random(seed)
    parts = ["new york city", "New York", "of the", "ÉTÉ", "a", "b", "été", "in order to go", "x" * 3000, "日本 語", "stop. Go", "\x0b", "tab\tbed", "…"]
    rows = [(choice.choice(["en", "fr", None]), "".join(choice.choice(parts) + choice.choice([" ", " ", " ", ", ", "\n", "  "]) for _ in range(60)))
            for _ in range(texts)]
    return rows + [("en", None), (None, ""), ("de", " . "), ("en", "of the " * 4000)]


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rows = phrase_rows(4, 300)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    expected = counted_phrases(rows, 30, 25)
    assert sorted(map(tuple, collocations.collocations(docs, most=25).collect())) == expected
    monkeypatch.setattr(collocations, "BITS", 64)  # a full bitmap changes nothing
    assert sorted(map(tuple, collocations.collocations(docs, most=25).collect())) == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_shard_intervals_count_occurrences():
    choice = random.Random(5)
    text = np.array([0] + [choice.choice([0, 1, 1, 2, 3]) for _ in range(400)], np.int32)
    index = collocations.ShardIndex(text)
    found = index.single_words()
    for length, right in ((2, False), (3, True), (4, False)):
        found = index.extended(found, right)
        runs = Counter(tuple(text[i:i + length].tolist()) for i in range(len(text) - length + 1))
        assert dict(zip(map(tuple, found.words.tolist()), found.sizes.tolist())) == {run: n for run, n in runs.items() if 0 not in run}


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_a_pass_counts_phrases_of_one_length(longest):
    """Shorter phrases have been counted before; listing them again costs more than the new ones."""
    choice = random.Random(6)
    texts = [" ".join(choice.choice("abcd") for _ in range(50)) for _ in range(20)]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    full = np.full(1, -1).view(np.uint64)
    [(phrases, sizes)] = collocations._candidates(iter([batch]), 0, [full] * (longest - 1))
    ids = dict(zip("abcd", collocations._word_ids("en", pa.array(list("abcd")), 0).tolist()))
    runs = Counter(tuple(ids[word] for word in text.split()[i:i + longest]) for text in texts for i in range(51 - longest))
    assert len(phrases) == len(runs)
    assert dict(zip(map(tuple, phrases.tolist()), sizes.tolist())) == runs
