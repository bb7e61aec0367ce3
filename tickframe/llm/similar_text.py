"""Groups of documents whose word shingles overlap, found with adaptive prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; groups are the connected components of these links.

Shingles are ordered from rare to common, so that the rare ones at the front of
a set, its prefix, decide which documents can link.  Two sets with an overlap
of at least ``o`` share ``m`` shingles among their first ``size - o + m``, for
every ``m``.  A document whose prefix meets few others is matched on one shared
shingle; one that would meet many takes a longer prefix and asks for as many
more shared shingles before its shingles are compared in full.

Equal sets count as one from the start.  Links are sought first between each
document and one leader per prefix shingle, which joins large groups of near
copies with one comparison per document.  What then still lies in different
groups is mostly edits of one text, each a little too far from the others.
Such sets are compared by their edits alone (see :mod:`tickframe.llm.edits`);
only pairs without a text in common are compared by their prefixes.  No pair that
could link two groups is left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.edits import SKETCHED, edit_links, homes
from tickframe.llm.graph import connected_components
from tickframe.llm.shingles import shingle_sets
from tickframe.llm.storage import stored
from tickframe.operators.joins import sized_broadcast

# Counters of the frequency sketch: 4 MB whatever the size of the corpus.
SKETCH_BITS = 19
_SKETCH_CHUNKS = 64
# Most shared shingles that a prefix may be lengthened for.
MAX_MATCHES = 4
# Turns of linking documents to leaders before pairs are compared one by one, and the
# share of tried pairs that must link for another turn to be worth while.
LEADER_TURNS = 6
_WORTH_WHILE = 0.02
# Ids sent to every task at most; more are joined by a shuffle.
BROADCAST_IDS = 500_000


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's id, its number of shingles and its group.

    Returns ``id_col``, ``n_shingles`` (distinct shingles of ``words`` words;
    a shorter text has one, its whole sequence) and ``component_id``, the
    smallest id reachable by links of at least ``percent`` per cent.

    Null and wordless texts have no shingles and stand alone.  Repeated rows
    come back as often as they are given.  A row with a null id gets the group
    of its text.  Sets are told apart by a 64-bit digest.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(_prefixes(texts, _frequencies(texts, words), words, percent), "prefixes")
    nodes = stored(sets.where("n > 0").groupBy("node").agg(
        F.first("n").alias("n"), F.min("id").alias("id"), F.first("prefix").alias("prefix"),
        F.first("sketch").alias("sketch")), "nodes")
    shared = stored(_shared_shingles(nodes.where("id is not null"), percent), "shared")

    links = None
    groups = shared.select("node", F.col("node").alias("group")).distinct()
    turn, last = 0, False
    while True:
        # Shingles are stored once; a turn adds only the map from sets to groups.
        placed = shared.join(sized_broadcast(groups, BROADCAST_IDS), "node")
        if last:
            contested = stored(homes(_contested(placed), nodes.select("node", "sketch")), "contested")
            pairs = stored(_remaining_pairs(contested, percent), "pairs")
            found = stored(_linked(pairs, nodes, texts, words, percent)
                           .union(_links_by_edits(contested, nodes, texts, words, percent)), "found")
        else:
            pairs = stored(_leader_pairs(placed, percent, turn), "pairs")
            found = stored(_linked(pairs, nodes, texts, words, percent), "found")
        new = found.count()
        if new or links is None:
            links = found if links is None else links.union(found)
            parts = stored(connected_components(links), "parts")
            groups = (shared.select("node").distinct()
                      .join(parts.select("node", "component"), "node", "left")
                      .select("node", F.coalesce("component", "node").alias("group")))
        if last:
            break
        turn += 1
        last = turn == LEADER_TURNS or new <= _WORTH_WHILE * pairs.count()
    members = nodes.select("node", "id").join(parts, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = members.groupBy("group").agg(F.min("id").alias("component_id"))
    found = members.join(smallest, "group").select("node", "component_id")
    return (sets.select("id", "n", "node").join(found, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _least_overlap(n: Column, percent: int) -> Column:
    """Fewest shingles that a set of ``n`` shares with any set it links to."""
    return F.ceil(n * percent / 100).cast("long")


def _digest(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """Counts of all shingles of the corpus in a sketch of fixed size."""
    slots = 1 << SKETCH_BITS
    width = slots // _SKETCH_CHUNKS
    schema = "chunk int, counts binary"

    def rows(counts: np.ndarray) -> pa.RecordBatch:
        chunks = counts.reshape(-1, width)
        kept = np.flatnonzero(chunks.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(kept.astype(np.int32)), pa.array([chunks[k].tobytes() for k in kept], pa.binary())],
            ["chunk", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.int64)
        for batch in batches:
            for hashes in shingle_sets(batch.column(0), words):
                np.add.at(counts, hashes >> np.uint64(64 - SKETCH_BITS), 1)
        yield rows(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_SKETCH_CHUNKS, width), np.int64)
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[chunk] += np.frombuffer(part.as_buffer(), np.int64)
        yield rows(counts.ravel())

    total = np.zeros((_SKETCH_CHUNKS, width), np.int64)
    summed = (texts.select("text").mapInArrow(count, schema)
              .repartition(_SKETCH_CHUNKS, "chunk").mapInArrow(add, schema))
    for row in summed.toLocalIterator():
        total[row["chunk"]] += np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def _prefixes(texts: DataFrame, frequencies: np.ndarray, words: int, percent: int) -> DataFrame:
    """``id, n, node, prefix, sketch``: size, digest, rarest and smallest shingles of each set."""
    sketch = texts.sparkSession.sparkContext.broadcast(np.minimum(frequencies, 2**32 - 1).astype(np.uint32))
    kind = texts.schema["id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sketch.value
        for batch in batches:
            sizes, digests, prefixes, sketches = [], [], [], []
            for hashes in shingle_sets(batch.column(1), words):
                n = len(hashes)
                overlap = -(-n * percent // 100)
                length = n - overlap + min(MAX_MATCHES, overlap)
                order = np.argsort(counts[hashes >> np.uint64(64 - SKETCH_BITS)], kind="stable")[:length]
                sizes.append(n)
                digests.append(_digest(hashes) if n else None)
                prefixes.append(hashes[order].view(np.int64))
                sketches.append((hashes[:SKETCHED] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            tokens = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)), pa.array(sketches, pa.list_(pa.int32()))],
                ["id", "n", "node", "prefix", "sketch"])

    return texts.mapInArrow(build, f"id {kind}, n long, node long, prefix array<long>, sketch array<int>")


def _shared_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """``token, node, n, matches, met, most``: prefix shingles that other sets' prefixes hold too.

    ``met`` is how many prefix shingles of others a set's prefix meets in all.
    ``most`` bounds its overlap with any linked set: the first shingle of that
    overlap is in both prefixes, so what stands before a set's first shared
    prefix shingle can't belong to it.
    ``matches`` is the number of shared shingles that a set asks for; its
    prefix is as long as that needs.
    """
    tokens = nodes.select("node", "n", F.posexplode("prefix").alias("pos", "token"))
    often = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    first = F.col("n") - _least_overlap(F.col("n"), percent)
    met = tokens.join(often, "token").withColumn("left", F.col("n") - F.col("pos")).withColumn("needs", F.greatest(F.col("pos") - first + 1, F.lit(1)))
    # A prefix for m matches meets at most (other holders of its shingles) / m candidates;
    # comparing one in full costs about n / 8 times as much as reading one holder.
    costs = [F.sum(F.when(F.col("needs") <= m, F.col("holders") - 1).otherwise(0))
             * (1 + F.col("n") / (8 * m)) for m in range(1, MAX_MATCHES + 1)]
    allowed = F.least(F.lit(MAX_MATCHES), _least_overlap(F.col("n"), percent)).cast("int")
    chosen = (met.groupBy("node", "n")
              .agg(F.array(*costs).alias("costs"), F.sum("holders").alias("met"), F.max("left").alias("most"),
                   F.collect_list(F.struct("token", "needs")).alias("tokens"))
              .withColumn("costs", F.slice("costs", F.lit(1), allowed))
              .withColumn("matches", F.array_position("costs", F.array_min("costs"))))
    return (chosen.select("node", "n", "matches", "met", "most", F.explode("tokens").alias("t"))
            .where("t.needs <= matches").select("t.token", "node", "n", "matches", "met", "most"))


def _full_sets(nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` for each of ``nodes`` (``node, id``)."""
    chosen = texts.join(sized_broadcast(nodes, BROADCAST_IDS), "id").select("node", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_pylist()
            found = list(shingle_sets(batch.column(1), words))
            # Another text may carry the same id.
            same = [k for k, hashes in enumerate(found) if _digest(hashes) == nodes[k]]
            found = [found[k] for k in same]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            hashes = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[k] for k in same], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))],
                ["node", "shingles"])

    return chosen.mapInArrow(build, "node long, shingles array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sizes and the bounds of their overlaps allow a link; ``a`` and ``b`` end column names."""
    sizes = [F.col(f"n{side}") for side in (a, b)]
    most = F.least(f"most{a}", f"most{b}")
    return ((F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
            & (most * (100 + percent) >= (sizes[0] + sizes[1]) * percent))


def _leader_pairs(placed: DataFrame, percent: int, turn: int) -> DataFrame:
    """For each set the leader of another group that it shares most shingles with.

    A leader is one of the sets that hold a shingle and have about the same
    size: in the first turn the one that shares most with all others, as the
    original of edited copies does, and later one drawn anew each turn.
    """
    band = F.floor(F.log("n") / math.log(100 / percent) + 0.5 * (turn % 2)) if percent < 100 else F.col("n")
    draw = -F.col("met") if turn == 0 else F.xxhash64("group", F.lit(turn))
    banded = placed.withColumn("band", band)
    first = banded.groupBy("token", "band").agg(
        F.min(F.struct(draw.alias("draw"), "node", "n", "most", "group")).alias("l"))
    leaders = first.select("token", "band", F.col("l.node").alias("leader"), F.col("l.n").alias("n_leader"),
                           F.col("l.most").alias("most_leader"), F.col("l.group").alias("group_leader"))
    return (banded.join(leaders, ["token", "band"])
            .where((F.col("group") != F.col("group_leader")) & _may_link("", "_leader", percent))
            .groupBy("node", "leader").agg(F.count("*").alias("common"))
            .groupBy("node").agg(F.max(F.struct("common", "leader")).alias("best"))
            .select(F.col("node").alias("a"), F.col("best.leader").alias("b")))


def _contested(placed: DataFrame) -> DataFrame:
    """The prefix shingles that sets of different groups hold."""
    open_tokens = (placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                   .where("low < high").select("token"))
    return placed.join(open_tokens, "token")


def _remaining_pairs(contested: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different groups and homes that share enough prefix shingles."""
    a, b = (contested.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "most", "matches", "group", "home")))
            for side in "ab")
    return (a.join(b, "token").where("group_a < group_b and home_a <> home_b").where(_may_link("_a", "_b", percent))
            .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
            .agg(F.count("*").alias("common"), F.first(F.least("matches_a", "matches_b")).alias("needed"))
            .where("common >= needed").select("a", "b"))


def _links_by_edits(contested: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between sets of one home, from their whole shingle sets."""
    members = contested.select("node", "home", "group").distinct()
    split = members.groupBy("home").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = stored(members.join(split.select("home"), "home"), "members")
    wanted = members.select("node").union(members.select("home")).distinct().join(nodes.select("node", "id"), "node")
    full = stored(_full_sets(wanted, texts, words).dropDuplicates(["node"]), "sets")
    return edit_links(members, full, percent)


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough.

    Pairs whose full prefixes share too little for any match count go first, so
    that whole sets are built and compared only for the likely ones.
    """
    sides = [nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                          F.col("prefix").alias(f"prefix_{side}"), F.col("id").alias(f"id_{side}")) for side in "ab"]
    needed = F.least(F.lit(MAX_MATCHES), _least_overlap(F.least("n_a", "n_b"), percent))
    likely = stored(pairs.join(sides[0], "a").join(sides[1], "b")
                    .where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= needed)
                    .select("a", "b", "id_a", "id_b"), "likely")
    ends = likely.select(F.col("a").alias("node"), F.col("id_a").alias("id")).union(likely.select("b", "id_b"))
    full = stored(_full_sets(ends.distinct(), texts, words), "sets")
    sides = [full.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab"]
    return (likely.select("a", "b").join(sides[0], "a").join(sides[1], "b")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
            .where(F.col("common") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("common")) * percent)
            .select("a", "b"))


def without_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row, that of the smallest id, left of each group of similar texts.

    Texts without words are alike to nothing and all stay, as do rows with a
    null id.  Rows that repeat both id and text stay once.
    """
    groups = stored(similar_groups(docs, id_col, text_col, words, percent), "groups")
    leaves = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    repeated = groups.groupBy(id_col).agg(F.count("*").alias("n")).where("n > 1").select(id_col)
    repeated = sized_broadcast(repeated, BROADCAST_IDS)
    kept = docs.join(sized_broadcast(leaves, BROADCAST_IDS), id_col, "left_anti").select(docs.columns)
    return kept.join(repeated, id_col, "left_anti").select(docs.columns).union(
        kept.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col, text_col]))
