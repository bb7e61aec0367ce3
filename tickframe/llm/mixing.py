"""Mixing sources by temperature, realised as permutations of blocks.

Each source's share of the corpus's tokens is raised to an exponent between 0
(all sources alike) and 1 (as they come) and normalised.  The exponent is found
by bisection, as the smallest that keeps a repetition limit or reaches a target
entropy.  Weights turn into a budget of tokens for each source, which is spent
on whole passes over its blocks and then on the first blocks of one more
permutation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.operators.joins import sized_broadcast

# Blocks that a source is dealt into; a budget is met to within one of them.
BLOCKS = 256
_GRID = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _bisect(measure, low: float, high: float, passes: int = 6) -> float:
    """The smallest exponent for which ``measure`` is met, to within 16**-passes.

    Each pass measures a grid of exponents at once, which stands for four
    halvings of the interval.
    """
    for _ in range(passes):
        grid = [low + (high - low) * k / _GRID for k in range(_GRID + 1)]
        met = measure(grid)
        first = next((k for k, ok in enumerate(met) if ok), _GRID)
        low, high = grid[max(first - 1, 0)], grid[first]
    return high


def exponent_for(sources: DataFrame, max_repeats: float | None = None,
                 max_entropy: float | None = None) -> float:
    """Smallest exponent at which the mix of ``sources`` (``tokens``) keeps both limits.

    ``max_repeats``: how often the most repeated source is read for one pass
    over the least repeated one.  ``max_entropy``: entropy of the weights in
    nats.  The limits always hold at 1 if they can be held at all.
    """
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.where("tokens > 0").select((F.col("tokens") / F.lit(total)).alias("p"))
    least, most = shares.agg(F.min("p"), F.max("p")).first() if total else (None, None)
    if least is None:
        return 1.0

    def met(grid: list[float]) -> list[bool]:
        sums = shares.agg(*[f for a in grid for f in (
            F.sum(F.pow("p", F.lit(a))), F.sum(F.pow("p", F.lit(a)) * F.log("p")))]).first()
        out = []
        for k, a in enumerate(grid):
            z, weighted = sums[2 * k], sums[2 * k + 1]
            entropy = math.log(z) - a * weighted / z
            repeats = (least / most) ** (a - 1)
            out.append((max_repeats is None or repeats <= max_repeats * (1 + 1e-12))
                       and (max_entropy is None or entropy <= max_entropy + 1e-12))
        return out

    return _bisect(met, 0.0, 1.0)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                max_repeats: float = 1.5, max_entropy: float | None = None, seed: int = 0,
                epoch_col: str = "epoch", position_col: str = "position") -> DataFrame:
    """``docs`` repeated so that sources reach their weights.

    Adds ``epoch_col`` (from 0), the pass over the source that a row belongs
    to, and ``position_col``, by which rows are to be read: blocks of all
    sources interleaved in a random order within each epoch.  Columns of
    ``docs`` with these names are replaced.  The budget is the
    smallest that reads every source at least once, so no document is lost.
    Null sources form one source; texts without words have no weight and are
    read once.  Blocks hold whole documents, dealt by id and text.
    """
    block = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    dealt = docs.select(F.col(source_col).alias("source"), block.alias("block"),
                        word_count(F.col(text_col)).alias("tokens"))
    blocks = stored(dealt.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    sources = stored(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = exponent_for(sources, max_repeats, max_entropy)
    most = sources.agg(F.max("tokens")).first()[0] or 1
    # Weight over share, scaled so that the largest source is read exactly once.
    passes = F.when(F.col("total") > 0, F.pow(F.col("total") / F.lit(most), F.lit(exponent - 1))).otherwise(1.0)
    spent = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    before = F.coalesce(F.sum("tokens").over(spent.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    copies = (blocks.withColumn("total", F.sum("tokens").over(Window.partitionBy("source")))
              .withColumn("passes", passes)
              .withColumn("copies", (F.floor("passes") + (
                  before < F.round((F.col("passes") - F.floor("passes")) * F.col("total"))).cast("int")).cast("int"))
              .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "copies"))
    rows = (docs.withColumn("_block", block)
            .join(sized_broadcast(copies.withColumnRenamed("copies", "_copies").withColumnRenamed("_block", "_b")),
                  F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_b"))))
    return (rows.withColumn(epoch_col, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn(position_col, F.xxhash64(F.lit(seed), epoch_col, "_source", "_block"))
            .drop("_block", "_b", "_source", "_copies"))
