"""Links between versions of one text, found by comparing their edits instead of the text.

Sets that share most prefix shingles with the same set, their home, are described
by what they add to it and leave out of it.  Where a set of n shingles has d
edits, two sets differ in d + d' - 2 * c shingles, c of the edits being common to
both, and they link if that is at most (1 - t) / (1 + t) of n + n'.  So

* sets with few edits link whatever these are.  If any two of a home do, then both
  also link to the one with the smallest burden, d less its allowance for n;
  one comparison a set finds all such groups;
* all others must have a known number of edits in common.  Edits are put in order
  from rare to common, and sets are compared only if they share one among the first
  d + 1 less that number.  The number depends on both burdens, so sets are sorted
  into bands by burden and look for partners in each band apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

# Bands of burden, each as wide as this share of the home's shingles.
_BANDS = 50
FEW_PARTNERS = 16
# Smallest shingles kept of each set, and how many of them it must have in common with its home.
SKETCHED = 16
_ALIKE = 8


def homes(shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """``shared`` (``token, node, met`` and more) with ``home``, the set that a set shares most tokens with.

    Only the most connected holder of a token can be a home, so versions of a text
    agree on one.  A home that has a home itself passes its sets on to that.

    Reading whole texts is worth while only for versions of one text that would
    meet many others by their tokens.  So a set is its own home if its ``sketch``,
    from ``sketches`` (``node, sketch``), is unlike that of its home, or if the
    home's sets meet no more than :data:`FEW_PARTNERS` others each.
    """
    hub = shared.groupBy("token").agg(F.max(F.struct("met", "node")).alias("hub"))
    best = (shared.select("token", "node").join(hub, "token").groupBy("node", "hub").agg(F.count("*").alias("common"))
            .groupBy("node").agg(F.max(F.struct("common", "hub")).alias("best"))
            .select("node", F.col("best.hub.node").alias("near")))
    best = stored(best, "near")
    further = best.select(F.col("node").alias("near"), F.col("near").alias("far"))
    home = best.join(further, "near", "left").select("node", F.coalesce("far", "near").alias("home"))
    alike = F.size(F.array_intersect("sketch", "home_sketch")) >= F.least(F.lit(_ALIKE), F.size("sketch"))
    home = (home.join(sketches, "node")
            .join(sketches.select(F.col("node").alias("home"), F.col("sketch").alias("home_sketch")), "home")
            .select("node", F.when(alike, F.col("home")).otherwise(F.col("node")).alias("home")))
    placed = shared.join(stored(home, "homes"), "node")
    met = (placed.groupBy("home", "token").agg(F.count("*").alias("holders"))
           .groupBy("home").agg(F.sum(F.col("holders") * (F.col("holders") - 1)).alias("meetings")))
    sizes = placed.groupBy("home").agg(F.count_distinct("node").alias("members"))
    crowded = met.join(sizes, "home").where(F.col("meetings") > FEW_PARTNERS * F.col("members")).select("home", F.lit(True).alias("crowded"))
    return (placed.join(crowded, "home", "left")
            .withColumn("home", F.when(F.col("crowded"), F.col("home")).otherwise(F.col("node"))).drop("crowded"))


def edit_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that join the groups of each home as far as any two of its sets link.

    ``members`` has ``node, home, group``; ``sets`` has ``node, shingles`` for
    each of them and for each home.
    """
    base = sets.select(F.col("node").alias("home"), F.col("shingles").alias("base"))
    # A shingle left out is told from one added by its complement.
    edits = F.concat(F.array_except("shingles", "base"),
                     F.transform(F.array_except("base", "shingles"), lambda s: F.bitwise_not(s)))
    known = (members.join(sets, "node").join(base, "home")
             .select("node", "home", "group", F.size("shingles").cast("long").alias("n"), edits.alias("edits"),
                     F.size("base").alias("n_home"))
             # Twice the edits, in hundredths, that a partner without burden must share.
             .withColumn("burden", (100 + percent) * F.size("edits") - (100 - percent) * F.col("n"))
             .withColumn("band", F.floor(F.col("burden") / ((100 + percent) * (1 + F.col("n_home") / _BANDS))).cast("int")))
    known = stored(known, "edited")

    lightest = known.groupBy("home").agg(F.min(F.struct("burden", "node")).alias("least"))
    light = (known.join(lightest, "home").where((F.col("burden") + F.col("least.burden") <= 0) & (F.col("node") != F.col("least.node")))
             .select(F.col("node").alias("a"), F.col("least.node").alias("b")))
    pairs = stored(_sharing_edits(known, percent), "edit-pairs")
    a, b = (known.select(*(F.col(c).alias(f"{c}_{side}") for c in ("node", "edits", "burden"))) for side in "ab")
    common = F.size(F.array_intersect("edits_a", "edits_b"))
    heavy = (pairs.join(a, "node_a").join(b, "node_b")
             .where(F.col("burden_a") + F.col("burden_b") <= 2 * (100 + percent) * common)
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    return light.union(heavy)


def _must_share(burden: Column, other: Column, percent: int) -> Column:
    """Edits that two sets have in common at least if they link."""
    return F.greatest(F.ceil((burden + other) / (2 * (100 + percent))), F.lit(1))


def _sharing_edits(known: DataFrame, percent: int) -> DataFrame:
    """``node_a, node_b``: sets of one home but different groups that share an edit among their first ones."""
    single = known.select("home", "node", F.explode("edits").alias("edit"))
    often = single.groupBy("home", "edit").agg(F.count("*").alias("holders"))
    ordered = (single.join(often, ["home", "edit"]).groupBy("home", "node")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "edit"))).alias("ordered")))
    partners = known.groupBy("home", "band").agg(F.min("burden").alias("lightest"))
    sought = (known.drop("edits", "n", "n_home").join(ordered, ["home", "node"])
              .join(partners.withColumnRenamed("band", "other"), "home")
              .withColumn("first", F.size("ordered") + 1 - _must_share(F.col("burden"), F.col("lightest"), percent))
              .where("first > 0")
              .select("home", "node", "group", "burden", "band", "other",
                      F.explode(F.slice("ordered", F.lit(1), F.col("first").cast("int"))).alias("e"))
              .where("e.holders > 1").withColumn("edit", F.col("e.edit")).drop("e"))
    a = sought.where("band <= other").select(
        "home", "edit", F.col("band").alias("low"), F.col("other").alias("high"), F.col("node").alias("node_a"), F.col("group").alias("group_a"))
    b = sought.where("band >= other").select(
        "home", "edit", F.col("other").alias("low"), F.col("band").alias("high"), F.col("node").alias("node_b"), F.col("group").alias("group_b"))
    return (a.join(b, ["home", "edit", "low", "high"]).where("group_a <> group_b")
            .where("low < high or node_a < node_b").select("node_a", "node_b").distinct())
