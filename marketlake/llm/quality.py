"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; everything else is unlabelled web text that mixes good and
bad.  A logistic model over format features minimises the non-negative unbiased risk: the risk of the
unlabelled texts as negatives, less the share that the positives among them explain, never below zero.
The class prior is estimated from the labelled documents, which also calibrate the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import held_out, kept_columns, read_corpus
from marketlake.llm.words import Slice, span_hashes, text_slices, word_spans

#: Most documents drawn as positives, as unlabelled texts and for calibration.
SAMPLE = 8000
#: Score from which a document counts as good.
THRESHOLD = 0.7

#: Byte classes: end of text, space, line break, a-z, A-Z, digits, other letters, marks of sentences, and one for each
#: group of symbols.
_GROUPS = (b" \t\r\x0b\x0c", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
           bytes(range(128, 256)), b".,;:?'\"-()", b"!", b"|/\\<>{}[]=_~^`", b"#$%&*+@")
_CLASS = np.full(256, len(_GROUPS) + 1, np.int64)
for _i, _group in enumerate(_GROUPS):
    _CLASS[list(_group)] = _i + 1
_CLASSES = len(_GROUPS) + 2
FEATURES = _CLASSES * _CLASSES + 6


def format_features(texts: Slice) -> np.ndarray:
    """One row per text: shares of neighbouring byte classes, text and word lengths, repeated words."""
    n = len(texts)
    sizes = np.diff(texts.bounds)
    owner = np.repeat(np.arange(n), sizes)
    kind = _CLASS[texts.data]
    following = np.zeros(len(kind), np.int64)
    following[:-1] = kind[1:]
    ends = texts.bounds[1:][sizes > 0] - 1
    following[ends] = 0
    pairs = np.bincount((owner * _CLASSES + kind) * _CLASSES + following, minlength=n * _CLASSES ** 2)
    shares = pairs.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    starts, stops, first = word_spans(texts)
    words = np.diff(first)
    lengths = np.concatenate([[0], np.cumsum(stops - starts)])
    squares = np.concatenate([[0], np.cumsum((stops - starts) ** 2)])
    mean = np.diff(lengths[first]) / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(np.diff(squares[first]) / np.maximum(words, 1) - mean ** 2, 0))
    hashes = span_hashes(texts.data, starts, stops)
    repeats = [_share_of_words(hashes[k:] == hashes[:len(hashes) - k], first, k) for k in (1, 2)]
    return np.column_stack([np.sqrt(shares), np.log1p(sizes), np.log1p(words), np.log1p(mean), np.log1p(spread), *repeats])


def _share_of_words(same: np.ndarray, first: np.ndarray, back: int) -> np.ndarray:
    """Share of each text's words that are marked; ``same[i]`` belongs to word ``i + back``."""
    marked = np.concatenate([np.zeros(back + 1, np.int64), np.cumsum(same)])[:first[-1] + 1]
    words = np.diff(first)
    return np.diff(marked[first]) / np.maximum(words, 1)


@dataclass
class QualityModel:
    """A standardised logistic model and its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -6, 6) @ self.weights + self.bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margin(features) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                            rate: float = 0.03, penalty: float = 3e-3) -> QualityModel:
    """Minimise the non-negative PU risk of the logistic loss by gradient descent with Adam's step sizes."""
    mean, scale = unlabelled.mean(axis=0), np.maximum(unlabelled.std(axis=0), 1e-3)
    p, u = (np.clip((x - mean) / scale, -6, 6) for x in (positive, unlabelled))
    model = np.zeros(p.shape[1] + 1)
    first, second = np.zeros_like(model), np.zeros_like(model)

    def pull(x: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        return np.append(x.T @ slopes, slopes.sum()) / len(x)

    for step in range(1, steps + 1):
        at_p, at_u = p @ model[:-1] + model[-1], u @ model[:-1] + model[-1]
        # The loss of a positive text is log(1 + exp(-m)), of a negative one log(1 + exp(m)).
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        negative_pull = pull(u, _sigmoid(at_u)) - prior * pull(p, _sigmoid(at_p))
        if negative_risk >= 0:
            gradient = prior * pull(p, -_sigmoid(-at_p)) + negative_pull
        else:
            gradient = -negative_pull
        gradient[:-1] += penalty * model[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        model -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, model[:-1], float(model[-1]))


def calibrate(model: QualityModel, features: np.ndarray, good: np.ndarray) -> None:
    """Fit slope and shift of the score to labelled texts by Newton steps (Platt scaling)."""
    margin = model.margin(features)
    spread = max(float(margin.std()), 1e-6)
    x = np.column_stack([margin / spread, np.ones(len(margin))])
    # Softened targets keep the fit finite when the classes are separable.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ fit)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit -= np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * fit), -2, 2)
    model.slope, model.shift = fit[0] / spread, fit[1]


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(batch.num_columns - 1)):
            rows = format_features(texts).astype(np.float32)
            kept = [c.slice(texts.first, len(texts)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=[*batch.schema.names[:-1], "features"])


def _drawn(rows: DataFrame, size: int) -> DataFrame:
    return rows.orderBy(F.xxhash64("id"), "id").limit(size)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", size: int = SAMPLE) -> QualityModel:
    """Fit the model to at most ``size`` positives, ``size`` unlabelled texts and ``size`` labelled ones.

    Documents are drawn by a hash of their id.  Without labels of both kinds, every text scores the share
    of positives.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id is not null").join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    parts = (
        _drawn(known.where("label = 1"), size).select("id", F.lit("p").alias("part"), "label"),
        _drawn(known, size).select("id", F.lit("l").alias("part"), "label"),
        _drawn(docs.select(F.col(id_col).alias("id")).where("id is not null"), size).select("id", F.lit("u").alias("part"), F.lit(0).alias("label")),
    )
    wanted = parts[0].union(parts[1]).union(parts[2]).groupBy("id").agg(F.collect_set(F.struct("part", "label")).alias("uses"))
    # At most three times ``size`` ids: the texts stay where they are.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(wanted), "id").select("id", "uses", "text")
    rows = texts.select(F.to_json("uses").alias("uses"), "text").mapInArrow(_featurise, "uses string, features binary").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES).astype(float)
    uses = rows["uses"].to_pylist()
    part = {k: np.array([f'"part":"{k}"' in u for u in uses], bool) for k in "plu"}
    good = np.array(['"part":"l","label":1' in u for u in uses], bool)[part["l"]]
    if not len(good) or good.all() or not good.any() or not part["u"].any():
        share = np.log((good.sum() + 1) / ((~good).sum() + 1))
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(share))
    model = fit_positive_unlabelled(features[part["p"]], features[part["u"]], float(good.mean()))
    calibrate(model, features[part["l"]], good)
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score (0 to 1, higher is better) of every whole text; NULL is scored as an empty one.

    Only the texts go to the Python workers, and only scores come back.
    """
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(format_features(part)) for part in text_slices(texts))]))

    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  threshold: float = THRESHOLD) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1, higher is better) and ``predicted`` of every whole text.

    A NULL text is scored as an empty one.
    """
    scored = docs.select(*kept_columns(keep, "score", "predicted"), quality_score(model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned outside the held-out fold."""
    docs = read_corpus(spark, tables_dir, "documents").withColumn("held_out", held_out())
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out())
    model = learn_quality(docs.where(~F.col("held_out")), labels)
    return score_quality(docs, model, keep=("doc_id", "held_out"))
