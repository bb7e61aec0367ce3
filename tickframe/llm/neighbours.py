"""Nearest neighbours by cross-polytope hashing.

Vectors are scaled to unit length by one more coordinate, so that the largest
inner product is also the smallest angle.  A pseudo-rotation, three rounds of
random signs and a fast Hadamard transform, turns them; the hash of a vector is
then the signed axis nearest to it.  A bucket joins as many such hashes as the
size of the index allows, so that a larger index has smaller shares in each.
Each of several tables uses rotations of its own, and a query probes the
buckets whose axes are nearest to it.  All vectors found are compared exactly,
so only the choice of candidates is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.operators.joins import sized_broadcast

# Vectors of one bucket that a task compares with the queries at once.
BLOCK = 4096
# Queries of one bucket that a task holds.
PART = 16384
# Queries compared with a block at once.
_QUERIES = 512
# Entries that a bucket should hold on average: smaller ones cost more to bring together than to compare.
BUCKET = 256
# Sending a query to one more bucket takes about as long as comparing it with this many entries.
_PROBE_COST = 32
# Most buckets that a query probes in one table, unless a single hash is used.
_MOST_PROBES = 512
# Queries that the number of probes is set on.
_ASKED = 200


def rotations(dims: int, tables: int, seed: int = 0) -> np.ndarray:
    """Random signs of all rounds: tables x 3 x the next power of two."""
    size = 1 << max(dims - 1, 0).bit_length()
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``vectors`` after each round's signs and a Hadamard transform."""
    out = np.zeros((len(vectors), signs.shape[1]))
    out[:, :vectors.shape[1]] = vectors
    for flips in signs:
        out = out * flips
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            out = out.reshape(len(vectors), -1)
            half *= 2
        out /= np.sqrt(out.shape[1])
    return out


def hash_widths(size: int, entries: int) -> list[list[int]]:
    """Possible keys for an index of ``entries``: the signed axes that each joined hash tells apart.

    The first is one whole hash of ``size`` axes.  Each further one has twice
    the buckets, as long as these hold ``BUCKET`` entries on average; its last
    hash looks at the first axes of its rotation only.
    """
    whole = size.bit_length()
    most = max(whole, (entries // BUCKET).bit_length() - 1)
    return [[2 * size] * (bits // whole) + [1 << bits % whole] * (bits % whole > 0) for bits in range(whole, most + 1)]


def nearest_buckets(vectors: np.ndarray, signs: np.ndarray, widths: list[int], count: int) -> np.ndarray:
    """Keys of the ``count`` buckets nearest to each row, nearest first.

    ``signs`` holds one rotation for each hash.  How far a bucket is from a row
    is the sum, over its hashes, of the squared distance that the bucket's axis
    is behind the row's nearest one.
    """
    keys = np.zeros((len(vectors), 1), np.int64)
    behind = np.zeros((len(vectors), 1))
    for flips, width in zip(signs, widths):
        turned = rotate(vectors, flips)[:, :width // 2]
        both = np.stack([turned, -turned], axis=2).reshape(len(vectors), -1)
        axes = np.argsort(-both, axis=1, kind="stable")[:, :count]
        gaps = (both.max(axis=1, keepdims=True) - np.take_along_axis(both, axes, axis=1)) ** 2
        # The pair of the i-th key and the j-th axis has i * j - 1 pairs before it at least.
        i, j = np.nonzero(np.outer(np.arange(1, keys.shape[1] + 1), np.arange(1, axes.shape[1] + 1)) <= count)
        total = behind[:, i] + gaps[:, j]
        order = np.argsort(total, axis=1, kind="stable")[:, :count]
        keys = np.take_along_axis(keys[:, i] * width + axes[:, j], order, axis=1)
        behind = np.take_along_axis(total, order, axis=1)
    return keys


def _valid(vector) -> "F.Column":
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def choose_probes(asked: np.ndarray, nearest: list[np.ndarray], points: np.ndarray, signs: np.ndarray,
                  entries: int, recall: float) -> tuple[list[int], int, float]:
    """The key, and the buckets to probe in each table, that find ``recall`` of all neighbours at least cost.

    ``asked`` are sampled queries, ``nearest`` the true neighbours of each and
    ``points`` a sample of the index, all as they are hashed.  Returns the
    widths of the key's hashes, the number of probes and the share of the index
    that a query is compared with, counting an entry once for each table.
    """
    owner = np.repeat(np.arange(len(asked)), list(map(len, nearest)))
    found = np.concatenate(nearest)
    best = None
    for widths in hash_widths(signs.shape[3], entries):
        most = widths[0] if len(widths) == 1 else _MOST_PROBES
        place = np.full(len(found), most)
        probed = []
        for table in signs:
            keys = nearest_buckets(asked, table, widths, most)
            met = keys[owner] == nearest_buckets(found, table, widths, 1)
            place = np.minimum(place, np.where(met.any(axis=1), met.argmax(axis=1), most))
            probed.append((keys, nearest_buckets(points, table, widths, 1)[:, 0]))
        probes = int(np.quantile(place, recall, method="higher")) + 1
        if probes > most:
            continue
        share = sum(np.isin(held, row[:probes]).mean() for keys, held in probed for row in keys) / len(asked)
        cost = share * entries + _PROBE_COST * probes * len(signs)
        if best is None or cost < best[0]:
            best = cost, widths, probes, share
    return best[1:]


def _true_neighbours(asked: list, index: DataFrame, k: int) -> DataFrame:
    """``query, key, v``: the ``k`` entries nearest to each of a few queries, from comparing them with all entries."""
    own = np.array([row["key"] for row in asked])
    q = np.stack([row["v"] for row in asked])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, scores = np.zeros((len(q), 0), np.int64), np.zeros((len(q), 0))
        for batch in batches:
            if not len(batch):
                continue
            held = batch["key"].to_numpy()
            new = np.where(own[:, None] == held, -np.inf, q @ np.stack(batch["v"].to_numpy()).T)
            scores = np.hstack([scores, new])
            keys = np.hstack([keys, np.broadcast_to(held, new.shape)])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            keys, scores = np.take_along_axis(keys, top, axis=1), np.take_along_axis(scores, top, axis=1)
        yield pd.DataFrame({"query": np.arange(len(q)).repeat(keys.shape[1]), "key": keys.ravel(),
                            "score": scores.ravel()})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    top = (index.select("key", "v").mapInPandas(compare, "query long, key long, score double")
           .where(F.col("score") > float("-inf"))
           .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k))
    return index.select("key", "v").join(F.broadcast(top.select("query", "key")), "key")


def _dealt(entries: DataFrame, probed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``key, bucket, block, part`` of both sides, so that each block of a bucket meets each part of its queries."""
    blocks = entries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    parts = probed.groupBy("bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    sizes = sized_broadcast(blocks.join(parts, "bucket"))

    def dealt(rows: DataFrame, own: str, count: str, other: str, others: str) -> DataFrame:
        return (rows.join(sizes, "bucket").withColumn(own, F.pmod(F.xxhash64("key"), F.col(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                .select("key", "bucket", "block", "part"))

    return dealt(entries, "block", "blocks", "part", "parts"), dealt(probed, "part", "parts", "block", "blocks")


def nearest_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, recall: float = 0.95, tables: int = 8, sample: int = 4000,
                       seed: int = 0) -> DataFrame:
    """For each query its ``k`` nearest other rows by inner product.

    How many hashes a bucket's key joins and how many buckets a query probes is
    set on a few queries whose neighbours are found by comparing them with the
    whole index, and on about ``sample`` of its entries, so that ``recall`` of
    the neighbours are expected to be found.
    ``is_query`` is a condition on the rows.  Returns ``query_id, rank`` (from
    1)``, id_col`` and ``score``, ties going to the smaller id.  Vectors that
    are null, zero, or hold null or non-finite components take no part, nor do
    rows with a null id or with a vector of another length than the most common
    one.  Of rows with the same id the one with the smallest vector counts.

    Equal vectors are one entry of the index with their ``k + 1`` smallest ids,
    which is all that a result can need.  A bucket is dealt into blocks of
    about ``BLOCK`` entries and the queries that probe it into parts of about
    ``PART``; each task meets one block with one part and passes on the best
    ``k`` of each query.
    """
    spark = vectors.sparkSession
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & _valid(F.col("v"))))
    dims = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id long, vec_id long, score double"
    if dims is None:
        empty = spark.createDataFrame([], schema)
        return empty.select("query_id", F.lit(1).alias("rank"), F.col("vec_id").alias(id_col), "score")
    rows = rows.where(F.size("v") == dims["d"]).groupBy("id").agg(F.min(F.struct("v", "asks")).alias("row"))
    rows = rows.select("id", "row.v", "row.asks")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    shortest, longest = rows.agg(F.min(norm), F.max(norm)).first()
    # Vectors of one length need no further coordinate.
    extended = shortest < 0.99 * longest

    first = Window.partitionBy("v").orderBy("id")
    index = (rows.select("id", "v").withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
             .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = stored(index.withColumn("key", F.element_at("ids", 1)), "index")
    def placed(v: np.ndarray, queries: bool) -> np.ndarray:
        """Vectors as they are hashed; entries of the index get the further coordinate."""
        if not extended:
            return v
        v = v if queries else v / longest
        return np.column_stack([v, np.zeros(len(v)) if queries else np.sqrt(np.maximum(0, 1 - (v * v).sum(axis=1)))])

    total = index.count()
    asked = stored(rows.where("asks").select(F.col("id").alias("key"), "v"), "queries")
    size = 1 << max(dims["d"] + extended - 1, 0).bit_length()
    hashes = len(hash_widths(size, total)[-1])
    signs = rotations(dims["d"] + extended, tables * hashes, seed).reshape(tables, hashes, 3, size)
    picked = asked.orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(_ASKED).collect()
    # A table with hardly more entries than neighbours asked for is searched whole.
    widths, probes = [2 * size], 2 * size
    if total > 2 * k and picked:
        nearest = [[] for _ in picked]
        for row in _true_neighbours(picked, index, k).collect():
            nearest[row["query"]].append(row["v"])
        points = index.where(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) < (sample << 30) // total + 1)
        points = np.stack([row["v"] for row in points.select("v").limit(2 * sample).collect()])
        widths, probes, _ = choose_probes(
            placed(np.stack([row["v"] for row in picked]), True), [placed(np.stack(v), False) for v in nearest],
            placed(points, False), signs, total, recall)

    def hashed(queries: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES):
                    rows = batch.iloc[start:start + _QUERIES]
                    v = placed(np.stack(rows["v"].to_numpy()), queries)
                    for table in range(tables):
                        keys = nearest_buckets(v, signs[table], widths, probes if queries else 1)
                        yield pd.DataFrame({"key": rows["key"].to_numpy().repeat(keys.shape[1]),
                                            "bucket": table * math.prod(widths) + keys.ravel()})
        return run

    entries = index.select("key", "v").mapInPandas(hashed(False), "key long, bucket long")
    probed = asked.mapInPandas(hashed(True), "key long, bucket long")
    left, right = _dealt(entries, probed)
    left = left.join(index, "key").select("bucket", "block", "part", "v", "ids")
    right = right.join(asked, "key").select("bucket", "block", "part", "key", "v")

    def best(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        v, ids = np.stack(block["v"].to_numpy()), block["ids"].to_numpy()
        found = []
        for start in range(0, len(queries), _QUERIES):
            part = queries.iloc[start:start + _QUERIES]
            q = np.stack(part["v"].to_numpy())
            scores = q @ v.T
            # The query's own entry may use up one place.
            places = min(k + 1, scores.shape[1])
            least = np.partition(scores, -places, axis=1)[:, -places]
            for row, at in enumerate(scores >= (least - 1e-9 * np.abs(least))[:, None]):
                at = np.flatnonzero(at)
                exact = (v[at] * q[row]).sum(axis=1)
                own = part["key"].iat[row]
                near = sorted((-s, i) for s, c in zip(exact.tolist(), at) for i in ids[c] if i != own)[:k]
                found += [(own, i, -s) for s, i in near]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    meeting = ["bucket", "block", "part"]
    candidates = (left.groupBy(*meeting).cogroup(right.groupBy(*meeting))
                  .applyInPandas(lambda a, b: best(a, b), schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (candidates.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), "score"))
