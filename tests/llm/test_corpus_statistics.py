"""Likelihoods, the dataset manifest and source divergence against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import divergence, jobs, likelihood, manifest


def lower(text: str | None) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def words(text: str | None) -> list[str]:
    return [w.decode() for w in lower(text).encode().split()] + ["</s>"]


# ---------------------------------------------------------------- likelihood


def texts(n: int) -> list[str | None]:
    rng = random.Random(4)
    follows = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    out: list[str | None] = [None, "", " \n\t", "É A a", "x" * 5000, " ".join("ab" * 3000)]
    while len(out) < n:
        w, line = rng.choice("abcdefghijklmnop"), []
        for _ in range(rng.randrange(60)):
            line.append(w.upper() if rng.random() < 0.1 else w)
            w = rng.choice(follows[w])
        out.append(" ".join(line))
    return out


@pytest.mark.parametrize("block_bytes", [300, likelihood.BLOCK_BYTES])
def test_likelihood_counts_every_training_token(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(likelihood, "RANGE_BYTES", 20 * block_bytes)
    rows = [(k, t, k % 5 != 0, "clash") for k, t in enumerate(texts(400))]
    rows += rows[7:9] + [(None, "a b", True, "clash"), (1000, "a b", None, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean, block string").repartition(3)
    got = likelihood.score_documents(docs, F.col("learns")).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    seen, pairs = Counter(), Counter()
    for _, text, learns, _ in rows:
        if learns:
            seen.update(words(text))
            pairs.update(zip(["</s>", *words(text)], words(text)))
    total, distinct = sum(seen.values()), len(seen)
    of = {r[0]: words(r[1]) for r in rows}
    for r in got:
        tokens = of[r.doc_id]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held = [r for r in got if r.doc_id and r.doc_id % 5 == 0 and r.doc_id > 5]       # the first texts are odd ones
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)       # pairs tell more than words


def test_pairs_seen_in_training_are_likelier_than_known_words_and_those_than_unseen_ones(spark):
    training = [(k, t, True) for k, t in enumerate(["a b c", "a b a b d", "b a c c a", "d d a b c"] * 10)]
    probes = [(100, "a b c", False), (101, "a b b", False), (102, "a b unseen", False)]
    docs = spark.createDataFrame(training + probes, "doc_id long, text string, learns boolean")
    score = {r.doc_id: r.score for r in likelihood.score_documents(docs, F.col("learns")).collect()}
    assert 0 > score[100] > score[101] > score[102]


def test_weights_find_the_better_estimate():
    level = np.array([0, 0, 3, 3])
    estimates = np.array([[0.01] * 4, [0.3, 0.2, 0.001, 0.002], [0.0, 0.0, 0.5, 0.9]])
    weights = likelihood.fit_weights(level, estimates, np.array([500.0, 400, 300, 800]))
    assert np.allclose(weights.sum(axis=1), 1) and (weights > 0).all()
    assert weights[0].argmax() == 1 and weights[3].argmax() == 2


def test_likelihood_of_nothing_and_without_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert likelihood.score_documents(docs.limit(0), F.lit(True)).collect() == []
    got = {r.doc_id: r for r in likelihood.score_documents(docs, F.lit(False)).collect()}
    assert (got[1].train_tokens, got[1].n_known, got[1].base_score) == (0, 0, 0.0) and got[2].n_tokens == 1


# ---------------------------------------------------------------- manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha("".join(digests[k:k + 8])) for k in range(0, len(digests), 8)]
    return digests[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9, "": 1, "é": 70}, {"a": 4097, "b": 4096, "c": 2}])
def test_every_witness_leads_to_the_root(spark, sizes):
    rows = [(k, group, f"row {k}") for group, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, g string, root string")
    found = manifest.dataset_manifest(df, manifest.row_digest([F.col("k"), F.col("root")]), F.col("g"), F.col("k"), keep=["k", "g"])
    leaves = {g: [sha(f"{len(str(k))}:{k}{len(f'row {k}')}:row {k}") for k in range(n)] for g, n in sizes.items()}
    subroots = {g: plain_root(ds) for g, ds in leaves.items()}
    root = plain_root([subroots[g] for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))])
    checked = found.select("*", manifest.fold(F.col("leaf"), F.col("witness")).alias("folded"),
                           manifest.fold(F.sha2("leaf", 256), F.col("witness")).alias("other")).drop("witness").collect()
    assert len(checked) == len(rows)
    for r in checked:
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaves[r.g][r.k], subroots[r.g], root, root) and r.other != root


def test_witnesses_of_an_open_tree_grow_with_each_sibling():
    tree = manifest.OpenTree(2)
    for name in "abc":
        tree.append(name)
    assert tree.witnesses == [[["", "bc"]], [["a", "c"]], [["ab", ""]]] and tree.root is None
    for name in "defghi":
        tree.append(name)
    assert tree.witnesses[0] == [["", "bcdefgh"], ["", ""]] and tree.witnesses[8] == [["", ""]]
    tree.close()
    assert tree.root == sha(sha("abcdefgh") + sha("i"))
    assert tree.witnesses[0][1] == ["", sha("i")] and tree.witnesses[8] == [["", ""], [sha("abcdefgh"), ""]]


def test_manifest_takes_nulls_and_repeated_rows_in_any_order(spark):
    rows = [(None, None, "x"), (1, "g", "x"), (1, "g", None), (1, "g", "x"), (None, "g", "")]

    def roots(order):
        df = spark.createDataFrame(order, "k long, g string, v string").repartition(2)
        digest = manifest.row_digest([F.col("k"), F.col("v")])
        found = manifest.dataset_manifest(df, digest, F.col("g"), F.col("k"), keep=["v"]).collect()
        assert len(found) == len(rows)
        return {r.root for r in found}

    assert roots(rows) == roots(rows[::-1]) and len(roots(rows)) == 1
    empty = spark.createDataFrame([], "k long, g string")
    assert manifest.dataset_manifest(empty, manifest.row_digest([F.col("k")]), F.col("g"), F.col("k")).collect() == []


# ---------------------------------------------------------------- divergence


def sql_rows(df) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", df.toPandas())
    return sorted(con.execute(jobs.SOURCE_DIVERGENCE_SQL).fetchall())


def test_divergence_equals_sql_with_ties_rare_terms_and_silent_sources(spark):
    rng = random.Random(8)
    rows = []
    for k in range(260):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["s0", "s0", "s1", "s2", None])
        text = " ".join(rng.choice(["Tick", "tick", "Börse", "a1b", "ÄÖ", "x_y"]) + "q" * min(int(rng.expovariate(0.3)), 9)
                        for _ in range(rng.randrange(40)))
        rows.append((k, lang, source, rng.choice([text, text, text, None, "123 !"]), "clash"))
    rows += [(300, "en", "silent", None, "x"), (301, "xx", "rare", "only here", "x"), (302, "xx", "other", "nor here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, item string")
    got = sorted(map(tuple, divergence.audit_sources(docs.repartition(5)).collect()))
    assert got == sql_rows(docs) and {"silent", "rare"} <= {r[1] for r in got}
    assert divergence.audit_sources(docs.limit(0)).collect() == []


def test_divergence_of_stored_documents_equals_sql(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    assert sorted(map(tuple, jobs.source_divergence(spark, sf_mid).collect())) == sql_rows(docs)
