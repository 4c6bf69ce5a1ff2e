"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import (chat_format, decontaminate, exact_dedup, language_id, mixing, near_dedup, ngram_lm, pii,
                            quality, token_count)

WORDS = [f"w{i}" for i in range(3000)]


def texts_frame(spark, texts, **columns):
    rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    extra = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}").repartition(3)


def sentence(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


def test_exact_copies(spark):
    texts = ["Same Text", "same text", None, "", "other", "ÉTÉ", "été", "x" * 200_000, "X" * 200_000]
    rows = {r["doc_id"]: r for r in exact_dedup.mark_copies(texts_frame(spark, texts, kept=["old"] * 9)).collect()}
    assert {i: r["keep_id"] for i, r in rows.items()} == {0: 1, 1: 1, 2: 3, 3: 3, 4: 4, 5: 5, 6: 6, 7: 8, 8: 8}
    assert [i for i, r in sorted(rows.items()) if r["kept"]] == [1, 3, 4, 5, 6, 8]
    assert exact_dedup.mark_copies(texts_frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("bits", [10, 17])
def test_filters_count_like_a_dictionary(spark, bits):
    rng = random.Random(15)
    values = [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(3000)] + [0, -1, 2 ** 63 - 1]
    rows = values + rng.choices(values, k=2000)
    found = exact_dedup.repeated_fingerprints(spark.createDataFrame([(v,) for v in rows], "v long").repartition(5), bits).collect()
    assert sorted(r[0] for r in found) == sorted(v for v, n in Counter(rows).items() if n > 1)


def test_slots_keep_their_size():
    assert exact_dedup.quotient_bits(0) == exact_dedup.quotient_bits(10 ** 8) == 10
    assert all(n / 2 ** exact_dedup.quotient_bits(n) <= exact_dedup.SLOT_FINGERPRINTS for n in (10 ** 9, 10 ** 11, 2 ** 40))


def test_near_duplicates_form_one_class(spark):
    rng = random.Random(5)
    original = sentence(rng, 300).split()
    texts = []
    for _ in range(60):
        copy = list(original)
        for at in rng.sample(range(300), 4):
            copy[at] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(original)] + [sentence(rng, 200) for _ in range(40)] + [None, "", "two words", "Two  words", "x " * 5000]
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(texts_frame(spark, texts)).collect()}
    assert {classes[i] for i in range(61)} == {0}
    assert all(classes[i] == i for i in range(61, 103))
    assert classes[103] == classes[104] == 103 and classes[105] == 105


def test_all_similar_pairs_share_a_class(spark):
    """Copies edited so much that only few pairs of a large family are similar."""
    rng = random.Random(11)
    original, texts = sentence(rng, 400).split(), []
    for _ in range(300):
        copy = list(original)
        for at in rng.sample(range(400), 6):
            copy[at] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    similar = [(i, j) for i in range(300) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(texts_frame(spark, texts)).collect()}
    assert similar and [(i, j) for i, j in similar if classes[i] != classes[j]] == []


def test_similar_pages_of_one_template(spark, monkeypatch):
    """Pages that share most of their words; only some of them are similar enough."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 4000)
    rng = random.Random(14)
    template, texts = sentence(rng, 160), []
    for _ in range(150):
        own = sentence(rng, rng.randrange(30, 60)).split()
        texts.append(f"{template} {' '.join(own)}")
        if rng.random() < 0.3:
            own[rng.randrange(30)] = "changed"
            texts.append(f"{template} {' '.join(own)}")
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(texts_frame(spark, texts)).collect()}
    assert 100 < len(set(root)) < len(texts)
    assert [classes[i] for i in range(len(texts))] == root


def test_rarest_shingles_meet():
    """Sets at the least similarity share one of their rarest shingles, whatever the counts."""
    rng, counts = np.random.default_rng(3), np.random.default_rng(4).integers(0, 9, near_dedup.COUNTERS)
    for size in range(1, 60):
        grams = rng.integers(-2 ** 62, 2 ** 62, 2 * size)
        common = -(-8 * size // 10)  # a subset of four fifths is just similar
        sets = pa.record_batch({"print": [1, 2], "grams": [grams[:size].tolist(), grams[:common].tolist()]})
        [found] = near_dedup._rarest(counts)(iter([sets]))
        left, right = map(set, found["rare"].to_pylist())
        assert left & right


def test_repeated_lines_do_not_part_copies(spark):
    rng = random.Random(6)
    line, texts = sentence(rng, 10), []
    for _ in range(10):
        text = sentence(rng, 300)
        texts += [f"{text} {line} {line}", f"{text} {' '.join([line] * 200)}"]
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(texts_frame(spark, texts)).collect()}
    assert classes == {i: i - i % 2 for i in range(20)}


def test_leaks_with_edits(spark):
    rng = random.Random(7)
    items = [sentence(rng, 40) for _ in range(5)] + ["too short", None]
    edited = items[2].split()
    edited[10], edited[25] = "changed", "words"
    del edited[30]
    texts = [sentence(rng, 100), sentence(rng, 50) + " " + items[1].upper() + ", " + sentence(rng, 50),
             sentence(rng, 9) + " " + " ".join(edited), None, "", "too short"]
    benchmark = texts_frame(spark, items).withColumnRenamed("doc_id", "item_id")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_leaks(texts_frame(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 2)}
    assert found[1, 1] == pytest.approx(1) and 0.8 < found[2, 2] < 1
    assert decontaminate.find_leaks(texts_frame(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_in_many_documents(spark):
    """One edited passage in hundreds of documents, and another edit of the same item in a single one."""
    rng = random.Random(8)
    item = sentence(rng, 40)
    often = " ".join("changed" if k % 5 == 4 else w for k, w in enumerate(item.split()))
    once = " ".join("other" if k % 5 == 1 else w for k, w in enumerate(item.split()))
    texts = [f"{sentence(rng, 30)} {often} {sentence(rng, 30)}" for _ in range(300)] + [once] + [sentence(rng, 90) for _ in range(50)]
    benchmark = texts_frame(spark, [item, sentence(rng, 40)]).withColumnRenamed("doc_id", "item_id")
    found = decontaminate.find_leaks(texts_frame(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 0) for i in range(301)]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randrange(0, 60)) for _ in range(600)] + [None]
    sources = [rng.choice(["a", "a", "a", "b", "c", "d"]) for _ in range(600)] + [None]
    docs = texts_frame(spark, texts, source=sources)
    rows = mixing.sample_to_targets(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r["source"]] += r["words"]
        taken[r["source"]] += r["words"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 30
    assert sorted(map(str, rows)) == sorted(map(str, mixing.sample_to_targets(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).count() == sum(r["copies"] * r["n"] for r in rows)


@pytest.mark.parametrize("power", [0.0, 0.5, 3.0])
def test_chances_follow_lengths(spark, power):
    """Shares taken of short and long documents, against chances found by bisection."""
    rng = random.Random(13)
    sizes = [rng.choice([4, 16, 64, 256]) for _ in range(6000)]
    docs = texts_frame(spark, ["x " * n for n in sizes], source=["a"] * 6000)
    rows = mixing.sample_to_targets(docs, share=0.4, power=power).collect()

    def chances(scale):
        return {n: min(1, scale * n ** power) for n in (4, 16, 64, 256)}

    low, high = 0.0, 1.0
    for _ in range(100):
        scale = (low + high) / 2
        low, high = (scale, high) if sum(n * chances(scale)[n] for n in sizes) < 0.4 * sum(sizes) else (low, scale)
    for n, chance in chances(low).items():
        assert sum(r["copies"] for r in rows if r["words"] == n) / sizes.count(n) == pytest.approx(chance, abs=0.05)
    # The closing document can miss by half the longest one.
    assert abs(sum(r["words"] * r["copies"] for r in rows) - 0.4 * sum(sizes)) <= 128


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_token_counts_equal_the_library(spark, tokenizer_path):
    import sentencepiece

    rng = random.Random(1)
    texts = [None, "", " ", "  a", "▁", "a▁b", "<s></s>", "日本語 한국어", "😀é́", "a" * 3000, "x" * 300 + "😀", "1234 5,6", "\n\t\x00"]
    texts += ["".join(rng.choice("ab ▁eтиon the日\n1é😀ß.,-") for _ in range(rng.randrange(900))) for _ in range(100)]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
    for r in token_count.count_tokens(texts_frame(spark, texts), tokenizer_path).collect():
        text = texts[r["doc_id"]] or ""
        assert (r["n_tokens"], r["n_bytes"]) == (len(model.encode(text)), len(text.encode()))


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ba", "mo", "ti", "ru"], "bb": ["ske", "vor", "ün", "gral"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(80)]
    texts = [" ".join("".join(rng.choice(syllables[g]) for _ in range(3)) for _ in range(30)) for g in langs]
    docs = texts_frame(spark, texts, lang=langs)
    samples = language_id.language_samples(docs.where("doc_id < 40"))
    found = {r["doc_id"]: r for r in language_id.predict_language(docs, samples).collect()}
    assert all(found[i]["lang_pred"] == langs[i] and 0 <= found[i]["score"] <= 1 for i in range(80))
    odd = language_id.predict_language(texts_frame(spark, [None, "", "123 !"]), samples).collect()
    assert {r["lang_pred"] for r in odd} == {"und"}


def test_language_scores_depend_on_the_text_alone(spark):
    """Phrases counted by plain search, piece by piece, whatever texts stand beside a text."""
    rng = random.Random(12)
    samples = {"aa": sentence(rng, 300, WORDS[:90]), "bb": sentence(rng, 300, WORDS[60:200])}
    texts = [" " + sentence(rng, rng.randrange(1, 300), [w.replace("w", "q") + "x" for w in WORDS[:50]] + ["é", "mo ti"]) + " " for _ in range(60)]
    samples = {k: v + " mo ti q x é qx" for k, v in samples.items()}

    def phrases(text, sample):
        count = 0
        for cut in range(0, len(text), language_id.CHUNK):
            piece, at = text[cut:cut + language_id.CHUNK], 0
            while at < len(piece):
                size = 1
                while at + size < len(piece) and piece[at:at + size + 1] in sample:
                    size += 1
                at, count = at + size, count + 1
        return count

    def plain(text):
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())

    expected = {}
    for i, text in enumerate(texts):
        text = plain(text)
        bits = [phrases(text, plain(s)) * math.log2(len(plain(s)) + 2) / len(text) for _, s in sorted(samples.items())]
        expected[i] = 1 / sum(2 ** (-8 * (b - min(bits))) for b in bits)
    docs = texts_frame(spark, texts)
    for parts in (1, 7):
        found = {r["doc_id"]: r["score"] for r in language_id.predict_language(docs.repartition(parts), samples).collect()}
        assert found == pytest.approx(expected)


def test_language_samples_take_equal_shares_of_whole_texts(spark):
    header = "header " * 1000
    docs = texts_frame(spark, [header + f"{chr(97 + i)}" * 200_000 for i in range(20)], lang=["aa"] * 20)
    sample = language_id.language_samples(docs)["aa"]
    share = language_id.SAMPLE_BYTES // 20
    assert len(sample) == 20 * share + 19
    assert sum(f"{chr(97 + i)}" * 100 in sample for i in range(20)) > 15


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    good = [rng.random() < 0.8 for _ in range(300)]
    texts = [sentence(rng, 40) if g else "$$$ ".join(rng.choice(WORDS) for _ in range(40)) for g in good]
    docs = texts_frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:150])], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    found = {r["doc_id"]: r for r in quality.score_quality(docs, model).collect()}
    assert all(found[i]["predicted"] == int(good[i]) for i in range(300))
    assert 0 <= found[300]["score"] == found[301]["score"] <= 1


def test_personal_data_equals_plain_search(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1", "😀 +1 (706) 555-3138, 4111 1111 1111 1111", None, "", "9" * 3000, "(706) 555-3138"]
    rows = {r["doc_id"]: r for r in pii.find_personal_data(texts_frame(spark, texts), []).collect()}
    assert [rows[i]["spans"] for i in range(7)] == [
        "email:0:5,email:5:11", "ip:0:7,ip:8:15", "phone:2:19,card:21:40", "", "", "", ""]
    many = ["call +1 (706) 555-3138 now"] * 30 + ["call (706) 555-3138 now"]
    cells = pii.learn_cells(texts_frame(spark, many))
    assert {r["doc_id"]: r["spans"] for r in pii.find_personal_data(texts_frame(spark, many), cells).collect()}[30] == "phone:5:19"


def test_long_lists_of_addresses(spark):
    """Tens of thousands of made-up addresses in one text, all found at their places."""
    text = "é " + " ".join(f"a{i}@b.c" for i in range(64_000)) + " +1 (706) 555-3138 x [at] y.z"
    docs = texts_frame(spark, [text, "host 10[.]20[.]30[.]40", *["host 10.20.30.40"] * 30])
    cells = pii.learn_cells(docs)
    rows = {r["doc_id"]: r for r in pii.find_personal_data(docs, cells).collect()}
    expected = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"a\d+@b\.c", text)]
    spans = rows[0]["spans"].split(",")
    assert spans[:64_000] == expected and spans[64_000].startswith("phone:") and rows[0]["n_email"] == 64_000
    assert rows[2]["spans"] == "ip:5:16"
    assert rows[1]["n_ip"] == 0


def test_thresholds_are_set_for_each_kind():
    assert pii._threshold([(0.9, 9, 1), (0.5, 1, 0), (0.2, 90, 0)], 0.9) == 0.5
    assert pii._threshold([(0.9, 1, 0)], 0.9) == float("inf")


def test_language_model_counts_and_probabilities(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 30, WORDS[:20]) for _ in range(60)] + [None, "", "unseen words"]
    train = ["1" if i % 5 else None for i in range(len(texts))]
    docs = texts_frame(spark, texts, train=train).selectExpr("doc_id", "text", "train = '1' as train")
    rows = {r["doc_id"]: r for r in ngram_lm.score_corpus(docs, "train", block_tokens=400).collect()}
    tokens = [[*re.findall(r"\S+", t or ""), None] for t in texts]
    counts = Counter(w for t, use in zip(tokens, train) if use for w in t)
    total, known = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    assert sum(r["score"] for r in rows.values()) > sum(r["base_score"] for r in rows.values())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_plain_counting(spark, order):
    """Scores from dictionaries of all n-grams, by the textbook formula."""
    rng = random.Random(16)
    texts = [" ".join(rng.choices(WORDS[:12], weights=range(1, 13), k=rng.randrange(25))) for _ in range(80)] + [None, "w1 unseen w2 w3"]
    train = [i % 5 != 0 and i < 81 for i in range(len(texts))]
    grams = [[tuple(([None] * (order - 1) + [*(t or "").split(), None])[k:k + order]) for k in range(len((t or "").split()) + 1)] for t in texts]
    values = {order: Counter(g for gs, use in zip(grams, train) if use for g in gs)}
    for n in range(order - 1, 0, -1):
        values[n] = Counter(g[1:] for g in values[n + 1])
    taken = {n: ngram_lm.discounts(*(sum(c == k for c in v.values()) for k in (1, 2, 3, 4))) for n, v in values.items()}

    def chance(gram):
        n = len(gram)
        value = values[n][gram]
        following = [c for g, c in values[n].items() if g[:-1] == gram[:-1]]
        freed = sum(taken[n][min(c, 3)] for c in following)
        lower = chance(gram[1:]) if n > 1 else 1 / (len(values[1]) + 1)
        return (value - taken[n][min(value, 3)] + freed * lower) / sum(following) if following else lower

    docs = texts_frame(spark, texts, train=[str(int(t)) for t in train]).selectExpr("doc_id", "text", "train = '1' as train")
    found = {r["doc_id"]: r["score"] for r in ngram_lm.score_corpus(docs, "train", block_tokens=300, order=order).collect()}
    assert found == pytest.approx({i: sum(math.log10(chance(g)) for g in gs) for i, gs in enumerate(grams)})
    assert ngram_lm.score_corpus(docs.limit(0), "train", order=order).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s>[\\ANS]"), (1, None, "tool[SAYS]", "x"), (2, 1, "assistant", None), (None, 0, None, "é😀")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(frame).collect()}
    assert chat_format.read_back(found[1]["formatted"]) == [(r, t) for _, _, r, t in turns[:3]]
    span = found[1]["loss_spans"][0]
    assert chat_format.unescape(found[1]["formatted"][span["start"]:span["end"]]) == turns[1][3]
    assert chat_format.read_back(found[2]["formatted"]) == [("assistant", "")]
    assert chat_format.read_back(found[None]["formatted"]) == [("", "é😀")]


@pytest.mark.parametrize("rows", [0, 3])
def test_empty_and_blank_tables(spark, tokenizer_path, rows):
    """No rows, or rows without text, source and language; other columns are named like results."""
    docs = spark.createDataFrame([(i, None, None, None, 1, 2, 3) for i in range(rows)],
                                 "doc_id long, text string, source string, lang string, score int, words int, class_id int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = quality.learn_quality(docs, labels)
    results = {
        "languages": language_id.predict_language(docs, language_id.language_samples(docs)),
        "near copies": near_dedup.near_duplicate_classes(docs),
        "copies": exact_dedup.mark_copies(docs),
        "mix": mixing.sample_to_targets(docs),
        "tokens": token_count.count_tokens(docs, tokenizer_path),
        "quality": quality.score_quality(docs, model),
        "personal data": pii.find_personal_data(docs, pii.learn_cells(docs)),
        "model": ngram_lm.score_corpus(docs.selectExpr("*", "true as train"), "train"),
    }
    assert {name: frame.count() for name, frame in results.items()} == dict.fromkeys(results, rows)
    assert decontaminate.find_leaks(docs, benchmark).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(chats).count() == 0
