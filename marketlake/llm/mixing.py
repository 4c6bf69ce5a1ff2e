"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Its documents are first allocated the certain whole
copies that the target covers; what is left of the target is a sample without replacement.  In it,
longer documents have a higher chance, so that the repeated part of a source keeps more connected text;
the chances of a source are scaled so that its expected words are those wanted.  Each document draws a
number, documents are ranked by the odds of that number divided by the odds of their chance, and the
first ones up to the wanted number of words are taken.  One further document closes what the last whole
document leaves of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus, whole_text, written

#: Weights given to the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most that a source may be repeated.
MIX_SHARE, MOST_COPIES = 1.5, 2
#: A document's chance grows with its words to this power; 0 gives all documents of a source the same chance.
LENGTH_POWER = 0.5
#: Classes per doubling of the length; documents of a class have the same chance.
LENGTH_CLASSES = 8
#: Rank bins per source, by which the cut is found without sorting a source.
BINS = 4096


def word_count(text: Column | str = "text") -> Column:
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source, from rows (source, words, n).

    The total is shared by weight; a source stops at ``most`` times its own words and the excess goes
    to the others by weight.  Capped sources are those with the least capacity per weight, so one pass
    over the sources in that order finds the level.  The windows hold one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(F.sum(F.col("words") * F.col("n")).alias("source_size"))
    cycle = F.array(*map(F.lit, weights))
    weighted = per_source.withColumn("weight", F.get(cycle, (F.row_number().over(ordered) - 1) % len(weights)))
    everything = Window.partitionBy(F.lit(0))
    by_capacity = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_capacity.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_capacity.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * most
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(onward)
    levelled = weighted.withColumn("level", level).withColumn("place", F.row_number().over(by_capacity))
    first_open = F.when(cap > F.col("level") * F.col("weight"), F.struct("place", "level"))
    final = F.min(first_open).over(everything)["level"]
    return levelled.select("source", "source_size", F.least(cap.cast("double"), F.coalesce(final * F.col("weight"), cap.cast("double"))).alias("target"))


def _draw(*keys: str) -> Column:
    """A number in (0, 1) that depends on the keys only, so that reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _rows(docs: DataFrame, id_col: str, text_col: str, source_col: str, *more: Column) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("words"),
                       F.xxhash64(whole_text(text_col)).alias("fingerprint"), *more)


def _with_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with what ``table`` holds for their source.  NULL is a source like others."""
    return rows.join(table.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), how).drop("_s")


def _length_class() -> Column:
    return F.when(F.col("words") > 0, F.floor(F.log2("words") * LENGTH_CLASSES))


def _preference(power: float) -> Column:
    """What a document's chance is proportional to within its source, unless that passes 1."""
    return F.pow(F.lit(2.0), _length_class() * F.lit(power / LENGTH_CLASSES))


def _chance_scales(sizes: DataFrame, targets: DataFrame, power: float) -> DataFrame:
    """Rows (source, scale): the chances min(1, scale * preference) make the expected words what is left of the target.

    Length classes are few, so the windows hold some hundred rows per source.  They start with the most
    preferred class: those before the first one whose chance stays within 1 are taken for certain.
    """
    classes = sizes.where("words > 0").groupBy("source", _preference(power).alias("preference")).agg(F.sum(F.col("words") * F.col("n")).alias("class_words"))
    ordered = Window.partitionBy("source").orderBy(F.col("preference").desc())
    certain = F.coalesce(F.sum("class_words").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("class_words") * F.col("preference")).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    scales = _with_source(classes, targets.select("source", "left")).withColumn("scale", (F.col("left") - certain) / rest)
    return scales.where("scale * preference <= 1").groupBy("source").agg(F.max_by("scale", "preference").alias("scale"))


def _ranked(rows: DataFrame, plan: DataFrame, power: float) -> DataFrame:
    """Add each document's rank within its source, and its bin: ranks up to 1 fill the lower half of the bins.

    A source's cut lies near rank 1, as a document's chance is that of a rank below 1.
    """
    draw, chance = _draw("doc_id", "fingerprint"), F.least(F.lit(1.0), F.coalesce("scale", F.lit(1.0)) * _preference(power))
    rank = F.when((F.col("left") > 0) & (chance > 1e-12), draw / (1 - draw) * (1 - chance) / chance)
    return _with_source(rows, plan).withColumn("rank", rank).withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))


def _sampled() -> Column:
    """Whether a ranked document lies before its source's cut."""
    before = F.col("bin") < F.coalesce("cut", F.lit(BINS))
    return F.coalesce(before | ((F.col("bin") == F.col("cut")) & (F.col("rank") <= F.col("cut_rank"))), F.lit(False))


def _sample_plan(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int, power: float) -> DataFrame:
    """One row per source that decides on all its documents: certain copies, the cut, the closing document."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, share, most).withColumn("certain", F.floor(ratio + 1e-12))
    targets = written(targets.withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size"))), "mix-targets")
    targets = written(_with_source(targets, _chance_scales(sizes, targets, power), "left"), "mix-chances")

    ranked, all_words = _ranked(sizes, targets, power), F.col("words") * F.col("n")
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        ranked.where("bin is not null").groupBy("source", "left", "bin").agg(F.sum(all_words).alias("bin_words"))
        .withColumn("before", F.coalesce(F.sum("bin_words").over(so_far), F.lit(0)))
    )
    cuts = written(bins.where("before <= left and left < before + bin_words").select("source", F.col("bin").alias("cut"), "before"), "mix-cuts")
    # Only the documents of the cut bin need an order.
    inside = Window.partitionBy("source").orderBy("rank", "doc_id", "fingerprint").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("run") <= F.col("left")
    edges = (
        _with_source(ranked, cuts).where("bin = cut").withColumn("run", F.col("before") + F.sum(all_words).over(inside))
        .groupBy("source", "cut", "before").agg(F.max(F.when(fits, F.col("rank"))).alias("cut_rank"), F.max(F.when(fits, F.col("run"))).alias("reached"))
        .select("source", "cut", "cut_rank", F.coalesce("reached", "before").alias("reached"))
    )
    plan = written(_with_source(targets, edges, "left"), "mix-edges")
    gap = F.col("left") - F.col("reached")
    miss = F.abs(gap - all_words)
    closing = (
        _ranked(sizes, plan, power).where(F.col("rank").isNotNull() & ~_sampled() & (miss < gap))
        .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "doc_id", "fingerprint")).alias("closing"))
    )
    return written(_with_source(plan, closing, "left"), "mix-plan")


def _with_copies(rows: DataFrame, plan: DataFrame, power: float) -> DataFrame:
    closes = F.col("doc_id").eqNullSafe(F.col("closing.doc_id")) & (F.col("fingerprint") == F.col("closing.fingerprint"))
    taken = _sampled() | F.coalesce(closes, F.lit(False))
    return _ranked(rows, plan, power).withColumn("copies", (F.col("certain") + taken.cast("int")).cast("int"))


def _sizes(docs: DataFrame, *columns: str) -> DataFrame:
    grouped = _rows(docs, *columns).groupBy("doc_id", "source", "words", "fingerprint")
    return written(grouped.agg(F.count(F.lit(1)).alias("n")), "mix-sizes")


def sample_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                      weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: int = MOST_COPIES,
                      power: float = LENGTH_POWER) -> DataFrame:
    """How often each document enters the mix.

    One row per distinct (doc_id, fingerprint, source) with ``n`` (rows of ``docs`` like it), ``words``,
    ``source_size``, ``target`` and ``copies`` (0 to ``most``).  A NULL text has no words; texts without
    words are allocated the certain copies only.  NULL is a source of its own and ranks last.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    picks = _with_copies(sizes, _sample_plan(sizes, weights, share, most, power), power)
    return picks.select("doc_id", "source", "fingerprint", "n", "words", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: int = MOST_COPIES,
                    power: float = LENGTH_POWER) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``sample_to_targets`` says.

    A row is decided by its own draw and its source's plan, so texts are not shuffled.
    """
    plan = _sample_plan(_sizes(docs, id_col, text_col, source_col), weights, share, most, power)
    rows = _rows(docs, id_col, text_col, source_col, F.struct(*docs.columns).alias("row"))
    picked = _with_copies(rows, plan, power).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return picked.select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "source")
    picks = sample_to_targets(docs)
    row = F.explode(F.sequence(F.lit(1), F.col("n")))
    return picks.select("doc_id", F.col("words").alias("size"), "source_size", "target",
                        (F.col("words") * F.col("copies")).alias("taken"), "source", row.alias("_row")).drop("_row")
