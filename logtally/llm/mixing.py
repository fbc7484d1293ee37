"""Mixing sources to target weights by temperature.

A source with token share ``p`` gets a weight in proportion to ``p ** exponent``.
Exponent 1 keeps the shares, 0 makes all sources equal.  The exponent is found by
bisection: the largest one whose weights reach a target entropy, or the smallest
one that repeats no source more than a limit.  The weights are then realised
exactly: each source is read whole as often as its budget allows, and the rest of
the budget is filled with whole blocks of documents in a pseudo-random order, the
last block document by document.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import read_table, saved

MAX_REPEATS = 2.0
STEPS = 6
PARTS = 16
SEED = 17


def _drawn(docs: DataFrame, seed: int, *columns: Column | str) -> DataFrame:
    """``columns`` of each row with ``name``, a key that tells a NULL source from every named one, and its ``draw``."""
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    return docs.select(*columns, name.alias("name"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"), F.col("doc_id").alias("id"))


def find_exponent(
    totals: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS
) -> float:
    """Exponent for ``totals`` (``tokens`` of each source, all positive).

    With ``target_entropy`` (a share of the entropy of equal weights) it is the largest
    exponent that reaches it; otherwise the smallest one with which no source is read
    more than ``max_repeats`` times as often as the largest source.  Each pass divides
    the bracket into 16 parts and evaluates all of them in one aggregate.
    """
    largest, whole, sources = totals.agg(F.max("tokens"), F.sum("tokens"), F.count("*")).first()
    if not sources or sources == 1:
        return 1.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / whole
    for _ in range(STEPS):
        tried = [low + (high - low) * i / PARTS for i in range(1, PARTS)]
        if target_entropy is not None:
            sums = [F.struct(F.sum(share**a), F.sum(share**a * a * F.log(share))) for a in tried]
            row = totals.agg(*sums).first()
            entropy = [log(z) - s / z for z, s in row]
            high_enough = [h >= target_entropy * log(sources) for h in entropy]
            passed = sum(high_enough)  # entropy falls as the exponent grows
            low, high = ([low, *tried][passed], [*tried, high][passed])
        else:
            row = totals.agg(*[F.max((F.col("tokens") / largest) ** (a - 1)) for a in tried]).first()
            failed = sum(r > max_repeats for r in row)  # repeats fall as the exponent grows
            low, high = ([low, *tried][failed], [*tried, high][failed])
    return low if target_entropy is not None else high


def _schedule(sized: DataFrame, exponent: float, budget: int | None, seed: int) -> tuple[DataFrame, DataFrame]:
    """How to read each source (``weight, full, blocks``), and the blocks that are read once more.

    A source is read ``full`` times.  The further blocks have the last ``draw, id`` that is
    read, or none if all of the block is.  A source of ``n`` documents has about ``sqrt(n)``
    blocks of ``sqrt(n)`` documents, so no window holds a large part of it.
    """
    totals = saved(sized.groupBy("name").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")))
    norm, largest = totals.agg(F.sum(F.col("tokens") ** exponent), F.max("tokens")).first()
    norm, least = norm or 1.0, F.lit(0)
    if budget is None:
        budget, least = (largest or 1) ** (1 - exponent) * norm, F.col("tokens")
    plan = saved(
        totals.withColumn("weight", F.col("tokens") ** exponent / norm)
        .withColumn("quota", F.greatest(F.floor(F.col("weight") * budget), least))
        .withColumn("full", F.floor(F.col("quota") / F.col("tokens")))
        .withColumn("rest", F.col("quota") - F.col("full") * F.col("tokens"))
        .select("name", "weight", "full", "rest", F.ceil(F.sqrt("docs")).alias("blocks"))
    )
    blocks = sized.join(plan, "name").withColumn("block", F.pmod("draw", "blocks"))
    order = F.xxhash64(F.lit(seed), "name", "block")
    before = Window.partitionBy("name").orderBy(order, "block").rowsBetween(Window.unboundedPreceding, -1)
    opened = saved(
        blocks.groupBy("name", "block", "rest")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .filter("start < rest")
        .select("name", "block", F.expr("rest - start").alias("room"), F.expr("start + tokens <= rest").alias("whole"))
    )
    # Equal rows share a place in the order, so they are read or left together.
    inside = Window.partitionBy("name", "block").orderBy("draw", "id")
    last = (
        blocks.join(opened.filter("NOT whole"), ["name", "block"])
        .withColumn("end", F.sum("n_tokens").over(inside))
        .filter("end <= room")
        .groupBy("name", "block")
        .agg(F.max(F.struct("draw", "id")).alias("last"))
    )
    return plan, saved(opened.filter("whole").select("name", "block").join(last, ["name", "block"], "full"))


def _timed(drawn: DataFrame, plan: DataFrame, more: DataFrame) -> DataFrame:
    """Add ``weight`` and ``times``, how often each row is read; both tables are far smaller than the documents."""
    placed = drawn.join(plan, "name").withColumn("block", F.pmod("draw", "blocks"))
    more = more.withColumn("again", F.lit(True))
    again = F.expr("again IS NOT NULL AND (last IS NULL OR struct(draw, id) <= last)")
    return placed.join(more, ["name", "block"], "left").withColumn("times", F.col("full") + again.cast("long"))


def _plan_mixture(docs: DataFrame, target_entropy: float | None, max_repeats: float, budget: int | None, seed: int):
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    sized = _drawn(docs, seed, "doc_id", "source", F.greatest(words, F.lit(1)).cast("long").alias("n_tokens")).checkpoint()
    totals = saved(sized.groupBy("name").agg(F.sum("n_tokens").alias("tokens")))
    return sized, *_schedule(sized, find_exponent(totals, target_entropy, max_repeats), budget, seed)


def mixture(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
    budget: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, source, epoch, n_tokens, weight``: one row for each time a document is read.

    Needs columns ``doc_id, source, text``.  Tokens are words between white space, at
    least one a document.  ``budget`` is the number of tokens of the whole mixture; left
    out, it is the smallest one that reads every document at least once.  No source
    exceeds its part of the budget, and each stays within one document of it.  NULL is a
    source of its own, NULL and empty texts count one token, an empty table gives no rows.
    """
    timed = _timed(*_plan_mixture(docs, target_entropy, max_repeats, budget, seed)).filter("times > 0")
    return timed.select("doc_id", "source", F.explode(F.expr("sequence(0L, times - 1)")).alias("epoch"), "n_tokens", "weight")


def mixed_documents(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
    budget: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``docs``, each repeated as often as :func:`mixture` reads it."""
    _, plan, more = _plan_mixture(docs, target_entropy, max_repeats, budget, seed)
    timed = _timed(_drawn(docs, seed, F.struct(*docs.columns).alias("row")), plan, more).filter("times > 0")
    return timed.select("row", F.explode(F.expr("sequence(1L, times)"))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture of the sources of ``documents`` in which no source is repeated more than twice."""
    return mixture(read_table(spark, folder, "documents"))
