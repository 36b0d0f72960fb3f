"""Mix the sources of a corpus to target weights.

Each source gets a target number of words. Within a source, long documents are
wanted more often than short ones, as only they show how a text holds together. So
each document has its own expected number of copies. Its whole part is certain and is
taken first. The rest is the probability of one more copy, drawn by Pareto order sampling: a
document with inclusion probability p and a random number u ranks by its random odds
u/(1-u) over its inclusion odds p/(1-p), and the lowest ranks are taken until the
words missing to the target are reached. The random number comes from the doc_id, so a
rerun takes the same documents.

Only the place where each source's order is cut has to be known to decide on a
document, so texts are never moved. The cut is found from word totals per slice of
the order, then in slices of the slice where it falls, then inside one of those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import saved
from marketlens.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2
LENGTH_FAVOUR = 0.25  # expected copies grow with this power of a document's length
SLICES = 1024
SEED = 17
# Sources are a recipe that people write; far more than this would not be one.
MAX_SOURCES = 100_000

PLAN_SCHEMA = "source string, length int, source_size long, target double, whole int, rest double, missing double"


def word_count(text) -> Column:
    """Number of words of a text (ASCII white space separates them); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """The default weights, repeating over the sources in their order."""
    return [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))]


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Split ``total`` by weight; what exceeds max_repeats times a size is shared again among the others."""
    targets = [0.0] * len(sizes)
    left, open_ = total, set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = left * weights[i] / weight if weight else 0.0
        full = {i for i in open_ if targets[i] > max_repeats * sizes[i]}
        if not full:
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def length_class(size) -> Column:
    """How often the size doubles one word; documents of a source and class have the same expected copies."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def random_number() -> Column:
    """A number between 0 and 1 that depends on the doc_id alone."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) + 0.5) / float(1 << 53)


def _rank(rest) -> Column:
    """Place in the Pareto order as q/(1+q), q being random odds over inclusion odds; null if nothing is drawn."""
    u = random_number()
    odds = u / (1 - u) * (1 - rest) / rest
    return F.when(rest > 0, odds / (1 + odds))


def expected_copies(lengths: Mapping[int, int], target: float, max_repeats: float, favour: float) -> dict[int, float]:
    """Copies of each document per length class, given the classes' words, so that the words expected are ``target``."""
    wanted = [n * 2 ** (favour * length) for length, n in lengths.items()]
    words = capped_targets([*lengths.values()], wanted, target, max_repeats)
    return {length: t / n if n else 0.0 for (length, n), t in zip(lengths.items(), words)}


def mixing_plan(
    sized: DataFrame,
    weigh: Callable[[Sequence[str | None]], Sequence[float]] = repeating_weights,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    favour: float = LENGTH_FAVOUR,
) -> DataFrame:
    """Per source and length class of ``sized`` (doc_id, source, size): the source's target, copies, and where its order is cut.

    ``weigh`` gets the sources in code point order, null last.
    """
    spark = sized.sparkSession
    if sized.select("source").distinct().limit(MAX_SOURCES + 1).count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources cannot be mixed by weight")
    lengths: dict[str | None, dict[int, int]] = {}
    for r in sized.groupBy("source", length_class(F.col("size")).alias("length")).agg(F.sum("size").alias("n")).collect():
        lengths.setdefault(r.source, {})[r.length] = r.n
    sources = sorted(lengths, key=lambda source: (source is None, source or ""))
    sizes = [sum(lengths[source].values()) for source in sources]
    targets = capped_targets(sizes, weigh(sources), share * sum(sizes), max_repeats)
    plan = []
    for source, size, target in zip(sources, sizes, targets):
        copies = expected_copies(dict(sorted(lengths[source].items())), target, max_repeats, favour)
        whole = {length: min(int(n), max_repeats) for length, n in copies.items()}
        missing = sum((n - whole[length]) * lengths[source][length] for length, n in copies.items())
        plan += [(source, length, size, target, whole[length], n - whole[length], missing) for length, n in copies.items()]
    plan = spark.createDataFrame(plan, PLAN_SCHEMA)

    ranked = (
        _with_plan(sized, plan).withColumn("rank", _rank(F.col("rest"))).where("rank IS NOT NULL")
        .select("doc_id", "source", "size", "rank", "missing", F.lit(0).cast("long").alias("before"))
    )
    for slices in (SLICES, SLICES**2):
        ranked = _where_cut(ranked, slices)
    within = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        ranked.withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("source").agg(
            F.max(F.when(F.col("middle") <= F.col("missing"), F.struct("rank", "doc_id"))).alias("last"),
            F.min(F.floor(F.col("rank") * SLICES**2) / SLICES**2).alias("start"),
        )
        .select(
            F.col("source").alias("cut_source"),
            F.coalesce("last", F.struct(F.col("start").alias("rank"), F.lit(None).cast("long").alias("doc_id"))).alias("last"),
        )
    )
    found = spark.createDataFrame(cuts.collect(), "cut_source string, last struct<rank: double, doc_id: long>")
    return plan.join(F.broadcast(found), F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "missing")


def _where_cut(ranked: DataFrame, slices: int) -> DataFrame:
    """The rows of the slice of each source's order in which the missing words are reached, with the words before it."""
    place = F.floor(F.col("rank") * slices)
    along = Window.partitionBy("source").orderBy("slice")
    cut = (
        ranked.groupBy("source", place.alias("slice"))
        .agg(F.sum("size").alias("words"), F.first("missing").alias("missing"), F.first("before").alias("before"))
        .withColumn("before", F.col("before") + F.sum("words").over(along) - F.col("words"))
        .where("before <= missing AND missing < before + words")
        .select(F.col("source").alias("cut_source"), F.col("slice").alias("cut_slice"), "before")
    )
    here = F.col("source").eqNullSafe(F.col("cut_source")) & (place == F.col("cut_slice"))
    return ranked.drop("before").join(F.broadcast(cut), here).drop("cut_source", "cut_slice")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with their plan columns, by source and size."""
    renamed = plan.withColumnsRenamed({"source": "plan_source", "length": "plan_length"})
    mine = F.col("source").eqNullSafe(F.col("plan_source")) & (length_class(F.col("size")) == F.col("plan_length"))
    return docs.join(F.broadcast(renamed), mine).drop("plan_source", "plan_length")


def copies_taken() -> Column:
    """How often the mix takes a document, given its doc_id and its source's plan columns."""
    drawn = F.struct(_rank(F.col("rest")).alias("rank"), F.col("doc_id").cast("long").alias("doc_id")) <= F.col("last")
    return F.col("whole") + F.when((F.col("rest") > 0) & drawn, 1).otherwise(0)


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    Sizes are in words; a null or empty text has size 0 and ``taken`` 0. A null
    source is a source of its own. Repeated rows count each, and are taken alike.
    Each source's taken words differ from its target by at most half a document.
    Other columns are ignored. ``options`` are those of :func:`mixing_plan`.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return _with_plan(sized, mixing_plan(sized, **options)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same columns."""
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = mixing_plan(sized, **options)
    plan = plan.select("source", "length", F.struct("rest", "last", "whole").alias("mixing_plan"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return (
        _with_plan(rows, plan)
        .select("row", "doc_id", "mixing_plan.*")
        .select("row", F.explode(F.array_repeat(F.lit(0), copies_taken().cast("int"))).alias("copy"))
        .select("row.*")
    )


def mixed_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the default mix takes of every document of a tables folder."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))
