"""Personal data: spans of e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with checks (part ranges, check digits, digit counts) give the base spans.  Looser
generators propose further candidates, such as numbers without their prefix or addresses with the dot
or the at-sign written out.  Gradient-boosted trees over format and context learn from the candidates
that the strict patterns confirm, and a threshold on the trees' probability, calibrated per kind to a
wanted precision, selects which of the others are added.

Everything runs as DataFrame expressions.  Features are small counts, so all candidates of a corpus
fall into a bounded number of cells; the trees are fitted to the weighted cells of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus, whole_text, written

KINDS = ("email", "ip", "card", "phone")

# The guards before the first character keep long runs linear; they don't change what matches.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
STRICT = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": _LOCAL + r"(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{2,4}(?![0-9])",
    "phone": r"(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: What a text must hold for a kind to be searched at all.
_NEEDS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9][\[(]?\.", "card": r"[0-9][\x20.-]?[0-9]", "phone": r"[0-9)][\x20.-][0-9(]|\+[0-9]"}
#: Words that announce personal data, looked for shortly before a candidate.
_ANNOUNCED = r"(?i)(?:mail|contact|phone|tel|call|mobile|fax|card|visa|account|host|server|address)[^\p{L}]*$"
_CONTEXT = 24
FEATURES = ("kind", "digits", "groups", "length", "announced", "attached")
#: Least share of confirmed candidates among those of a kind at or above its threshold.
PRECISION = 0.95
#: Matches that are placed by one fold; a fold copies what it has found at every step.
_RUN = 128


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _check_digit(number: Column) -> Column:
    """The Luhn sum over the digits of ``number`` is a multiple of ten."""
    reverse = F.reverse(number)

    def worth(i: Column) -> Column:
        digit = F.ascii(F.substring(reverse, i, F.lit(1))) - 48
        return F.when(i % 2 == 1, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & _check_digit(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _found(kind: str, patterns: dict[str, str], describe: Callable[[Column, Column], dict[str, Column]], accept: Callable[[Column], Column]) -> Column:
    """All accepted matches as structs of start, end (code points, exclusive) and what ``describe`` gives.

    The text between the matches tells where each begins: folds over short runs of matches add up the
    lengths, so that the time grows with the number of matches and not with its square.
    """
    text, pattern = F.col("text"), patterns[kind]
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def span(start: Column, piece: Column) -> Column:
        extra = describe(piece["gap"], piece["match"])
        return F.struct(start.alias("start"), (start + F.length(piece["match"])).alias("end"), *[v.alias(k) for k, v in extra.items()])

    empty = F.filter(F.array(span(F.lit(0), F.struct(F.lit("").alias("gap"), F.lit("").alias("match")))), lambda _: F.lit(False))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        kept = F.when(piece["match"].isNotNull() & accept(piece["match"]), F.concat(state["spans"], F.array(span(start, piece)))).otherwise(state["spans"])
        return F.struct((start + F.coalesce(F.length(piece["match"]), F.lit(0))).alias("at"), kept.alias("spans"))

    def width(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def placed(found: Column) -> Column:
        """All spans of one text, from its pieces."""
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / _RUN).cast("int")), lambda k: F.slice(found, k * _RUN + 1, _RUN))
        begins = F.array(F.struct(F.lit(0).alias("at"), F.slice(found, 1, 0).alias("run")))
        begins = F.aggregate(
            runs, F.struct(F.lit(0).alias("at"), F.slice(begins, 1, 0).alias("runs")),
            lambda state, run: F.struct(F.aggregate(run, state["at"], lambda at, piece: at + width(piece)).alias("at"),
                                        F.concat(state["runs"], F.array(F.struct(state["at"].alias("at"), run.alias("run")))).alias("runs")),
            lambda state: state["runs"])
        return F.flatten(F.transform(begins, lambda r: F.aggregate(
            r["run"], F.struct(r["at"].alias("at"), empty.alias("spans")), add, lambda state: state["spans"])))

    # The array of one lets the pieces be computed once.
    found = F.flatten(F.transform(F.array(pieces), placed))
    return F.when(text.rlike(_NEEDS[kind]) & text.rlike(pattern), found).otherwise(empty)


def _base(kind: str) -> Column:
    return _found(kind, STRICT, lambda gap, match: {}, lambda match: _confirmed(kind, match))


def _candidates(kind: str) -> Column:
    """Loose matches with their features; none depends on the checks that confirm a base span."""
    def features(gap: Column, match: Column) -> dict[str, Column]:
        before = F.right(gap, F.lit(_CONTEXT))
        return {
            "kind": F.lit(KINDS.index(kind)),
            "digits": F.least(F.length(_digits(match)), F.lit(20)),
            "groups": F.least(F.size(F.split(match, "[^A-Za-z0-9]+")), F.lit(6)),
            "length": F.least(F.floor(F.length(match) / 4).cast("int"), F.lit(10)),
            "announced": before.rlike(_ANNOUNCED).cast("int"),
            "attached": before.rlike(r"[\p{L}0-9]$").cast("int"),
        }
    return _found(kind, LOOSE, features, lambda match: F.lit(True))


def _overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` overlaps one of ``others``, which are in order and don't overlap each other.

    Few are tried one by one; among many, halving steps find the first that ends after ``span`` begins.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(29, -1, -1)])
    before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(others, n + step - 1)["end"] <= span["start"], n + step).otherwise(n))
    tried = F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
    return F.when(F.size(others) <= 32, tried).otherwise(F.coalesce(F.get(others, before)["start"] < span["end"], F.lit(False)))


def _cell(span: Column) -> Column:
    return F.concat_ws(".", *[span[f].cast("string") for f in FEATURES])


def _with_spans(docs: DataFrame, text_col: str) -> DataFrame:
    found = docs.withColumn("text", whole_text(text_col)).withColumns({f"_{k}": _base(k) for k in KINDS})
    return found.withColumn("_loose", F.concat(*[_candidates(k) for k in KINDS]))


def learn_cells(docs: DataFrame, text_col: str = "text", precision: float = PRECISION) -> list[str]:
    """Feature cells whose candidates count as personal data, learned from all candidates of ``docs``.

    A candidate is confirmed if a base span of its kind overlaps it.
    """
    spans = _with_spans(docs.select(F.col(text_col).alias("text")), "text")

    def labelled(span: Column) -> Column:
        confirmed = F.lit(False)
        for i, kind in enumerate(KINDS):
            confirmed = F.when(span["kind"] == i, _overlaps(span, F.col(f"_{kind}"))).otherwise(confirmed)
        return F.struct(*[span[f].alias(f) for f in FEATURES], confirmed.cast("double").alias("label"))

    cells = spans.where(F.size("_loose") > 0).select(F.explode(F.transform("_loose", labelled)).alias("span")).select("span.*")
    cells = written(cells.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")).coalesce(1), "pii-cells")
    if cells.isEmpty():
        return []
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(cells)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=12, maxDepth=4, stepSize=0.3, minInstancesPerNode=1, seed=7).fit(vectors)
    scored = trees.transform(vectors).select("kind", _cell(F.struct(*FEATURES)).alias("cell"), vector_to_array("probability")[1].alias("p"), "label", "weight").collect()
    chosen: set[str] = set()
    for kind in range(len(KINDS)):
        of_kind = [(round(r["p"], 9), r["weight"], r["label"], r["cell"]) for r in scored if r["kind"] == kind]
        threshold = _threshold([row[:3] for row in of_kind], precision)
        chosen |= {cell for p, _, _, cell in of_kind if p >= threshold}
    return sorted(chosen)


def _threshold(scored: list[tuple[float, float, float]], precision: float) -> float:
    """The lowest score at or above which the wanted share of (score, weight, label) is confirmed."""
    threshold, right, total = float("inf"), 0.0, 0.0
    by_score: dict[float, list[float]] = {}
    for p, weight, label in scored:
        sums = by_score.setdefault(p, [0.0, 0.0])
        sums[0] += weight * label
        sums[1] += weight
    for p in sorted(by_score, reverse=True):
        right, total = right + by_score[p][0], total + by_score[p][1]
        if right >= precision * total:
            threshold = p
    return threshold


def find_personal_data(docs: DataFrame, cells: list[str], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Spans of every whole text: doc_id, counts of base spans, ``base_sha256`` and ``spans``.

    Spans read kind:start:end, in code points with the end exclusive, ordered by start and kind and joined
    by commas.  Added spans never overlap base ones.  A NULL text is empty and has none.
    """
    found = _with_spans(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text")

    def keyed(spans: Column, kind: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end")))

    base = F.concat(*[keyed(F.col(f"_{k}"), F.lit(i)) for i, k in enumerate(KINDS)])
    names = F.array(*map(F.lit, KINDS))
    accepted = F.array(*map(F.lit, cells)) if cells else F.array().cast("array<string>")
    found = found.withColumn("_all", base)

    def is_added(span: Column) -> Column:
        chosen = F.array_contains(accepted, _cell(span))
        for kind in KINDS:
            chosen = chosen & ~_overlaps(span, F.col(f"_{kind}"))
        return chosen

    added = F.filter("_loose", is_added)
    added = F.transform(added, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *[F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(F.col("_all")), 256).alias("base_sha256"), listed(F.concat("_all", added)).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, with trees learned from the same documents."""
    docs = read_corpus(spark, tables_dir, "documents")
    return find_personal_data(docs, learn_cells(docs))
