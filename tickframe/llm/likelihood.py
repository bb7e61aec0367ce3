"""Log-likelihood of documents under an interpolated word-pair model.

A token's probability mixes three estimates: how often it followed the token
before it, how often it occurs at all, and an even share for every word.  The
weights depend on how often the token before was seen: the more often, the more
its own followers count.  They are learned by expectation-maximisation on
training documents held back from the counts.

Counts of word pairs have no bound, so they are never gathered in one place.
Documents are packed into blocks.  A block asks for the counts of its distinct
words and pairs, each range of hashes is counted in one group, and the counts
come back in the order they were asked for.  A pair that fills the corpus is
asked for once by each block, so no group is larger for it.

Words are told apart by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shingles import join_hashes, word_hashes
from tickframe.llm.storage import stored

# Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 4 << 20
# Bytes of text whose distinct words and pairs are counted in one group.
RANGE_BYTES = 8 << 20
# One training document in this many sets the weights instead of being counted for them.
TUNING_SHARE = 20
# The end of a text, and what stands before its first word.
_END = np.uint64(0x5851F42D4C957F2C)
_PAIR = np.uint64(1)
# Steps of a doubling in which probabilities are grouped while weights are learned.
_STEPS = 4
_LEVELS = 65


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with its tokens and log10 probabilities; learns from rows where ``training`` holds.

    Tokens are the words of a text, with A to Z lower-cased, and one end.  Returns
    ``id_col``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` (all
    in training), ``base_score`` (each token by its own count plus a tenth) and
    ``score`` (the interpolated model).

    A null or empty text is its end alone.  Repeated rows come back, and count in
    training, as often as they are given; a null ``training`` is false.  Without
    training rows every token is as likely as any other.
    """
    learns = F.coalesce(training, F.lit(False))
    # Copies of a text are held back together, or the pairs of a copy would seem certain.
    tuning = learns & (F.pmod(F.xxhash64(text_col), F.lit(TUNING_SHARE)) == 0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learns.alias("learns"), tuning.alias("tuning"))
    blocks = stored(rows.mapInArrow(_pack, "block long, tuning boolean, bytes long, docs binary"), "text-blocks")
    size = blocks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    counts = stored(_count(blocks, size // RANGE_BYTES + 1), "pair-counts")
    totals = counts.where("block is null").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _TOTALS]).first().asDict()
    answers = counts.where("block is not null").drop(*_TOTALS)
    weights = _learn_weights(blocks, answers, totals)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_counts(blocks, answers, _scorer(weights, totals["words"], totals["tokens"]), schema).withColumnRenamed("id", id_col)


# ---------------------------------------------------------------- blocks and their keys


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as blocks of compressed Arrow data; rows that set the weights have blocks of their own."""
    task = TaskContext.get().partitionId() << 32
    open_blocks: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
    held = {False: 0, True: 0}
    made = 0

    def close(tuning: bool) -> pa.RecordBatch:
        nonlocal made
        table = pa.Table.from_batches(open_blocks[tuning])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        row = [[task + made], [tuning], [held[tuning]], [sink.getvalue().to_pybytes()]]
        made, held[tuning], open_blocks[tuning] = made + 1, 0, []
        return pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(row, [pa.int64(), pa.bool_(), pa.int64(), pa.binary()])],
            ["block", "tuning", "bytes", "docs"])

    for batch in batches:
        for tuning in (False, True):
            part = batch.filter(batch.column(3) if tuning else pa.compute.invert(batch.column(3))).select([0, 1, 2])
            lengths = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(part.column(1)), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < part.num_rows:
                before = lengths[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(lengths, before + BLOCK_BYTES - held[tuning], "right")))
                open_blocks[tuning].append(part.slice(first, last - first))
                held[tuning] += int(lengths[last - 1] - before)
                if held[tuning] >= BLOCK_BYTES or last < part.num_rows:
                    yield close(tuning)
                first = last
    for tuning in (False, True):
        if open_blocks[tuning]:
            yield close(tuning)


def _unpack(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all().combine_chunks()


class _Tokens:
    """The tokens of a block, each with the number of its word and of the pair it ends."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        tokens, lengths = [], []
        for chunk in texts.chunks:
            for words, bounds in word_hashes(chunk):
                tokens.append(np.insert(words, bounds[1:], _END))
                lengths.append(np.diff(bounds) + 1)
        self.lengths = np.concatenate(lengths)
        token = np.concatenate(tokens)
        before = np.concatenate([[_END], token[:-1]])
        keys = np.concatenate([token & ~_PAIR, join_hashes(before, token) | _PAIR])
        self.keys, number = np.unique(keys, return_inverse=True)
        self.word, self.pair = number[:len(token)], number[len(token):]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes, high bytes first."""
    planes = np.ascontiguousarray(numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _numbers(planes: pa.Scalar, n: int) -> np.ndarray:
    raw = pa.decompress(planes.as_buffer(), decompressed_size=8 * n, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, n).T).view(">u8").ravel().astype(np.uint64)


# ---------------------------------------------------------------- counting

_TOTALS = ["words", "tokens", "fitted_words", "fitted_tokens"]


def _count(blocks: DataFrame, ranges: int) -> DataFrame:
    """``block, tuning, part, n, counted, fitted``: counts of a block's keys within one range of hashes.

    ``counted`` covers all training documents, ``fitted`` those that don't set
    the weights.  A row without a block holds totals of a range.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
        for batch in batches:
            for block, tuning, docs in zip(*[batch.column(k) for k in range(3)]):
                table = _unpack(docs)
                found = _Tokens(table.column("text"))
                learns = np.repeat(table.column("learns").to_numpy().astype(np.int64), found.lengths)
                seen = np.bincount(found.word, learns, len(found.keys)) + np.bincount(found.pair, learns, len(found.keys))
                cuts = [0, *np.searchsorted(found.keys, borders).tolist(), len(found.keys)]
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.as_py()] * len(parts), pa.int64()), pa.array([tuning.as_py()] * len(parts), pa.bool_()),
                    pa.array([k for k, _, _ in parts], pa.int64()), pa.array([b - a for _, a, b in parts], pa.int64()),
                    pa.array([_planes(found.keys[a:b]) for _, a, b in parts], pa.binary()),
                    pa.array([_planes(seen[a:b].astype(np.uint64)) for _, a, b in parts], pa.binary())],
                    ["block", "tuning", "part", "n", "keys", "seen"])

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked.column("n").to_pylist()
        keys = np.concatenate([_numbers(k, n) for k, n in zip(asked.column("keys"), sizes)])
        seen = np.concatenate([_numbers(s, n) for s, n in zip(asked.column("seen"), sizes)]).astype(np.int64)
        distinct, number = np.unique(keys, return_inverse=True)
        tuning = np.repeat(asked.column("tuning").to_numpy().astype(bool), sizes)
        counted = np.bincount(number, seen, len(distinct)).astype(np.uint64)
        fitted = np.bincount(number, np.where(tuning, 0, seen), len(distinct)).astype(np.uint64)
        is_word = distinct & _PAIR == 0
        totals = [int(np.sum(c[is_word] > 0)) if k == 0 else int(np.sum(c[is_word])) for c in (counted, fitted) for k in (0, 1)]
        ends = np.cumsum(sizes)
        parts = [(number[e - n:e]) for e, n in zip(ends, sizes)]
        nothing = [None] * len(sizes)
        return pa.table({
            "block": pa.chunked_array([asked.column("block").combine_chunks(), pa.array([None], pa.int64())]),
            "tuning": pa.array([*asked.column("tuning").to_pylist(), None], pa.bool_()),
            "part": pa.array([*asked.column("part").to_pylist(), None], pa.int64()),
            "n": pa.array([*sizes, None], pa.int64()),
            "counted": pa.array([*[_planes(counted[p]) for p in parts], None], pa.binary()),
            # Only blocks that set the weights need the counts without themselves.
            "fitted": pa.array([*[_planes(fitted[p]) if t else None
                                  for p, t in zip(parts, asked.column("tuning").to_pylist())], None], pa.binary()),
            **{name: pa.array([*nothing, total], pa.int64()) for name, total in zip(_TOTALS, totals)}})

    asked = blocks.select("block", "tuning", "docs").mapInArrow(
        ask, "block long, tuning boolean, part long, n long, keys binary, seen binary")
    return asked.groupBy("part").applyInArrow(answer, (
        "block long, tuning boolean, part long, n long, counted binary, fitted binary, "
        + ", ".join(f"{name} long" for name in _TOTALS)))


def _with_counts(blocks: DataFrame, answers: DataFrame, use, schema: str) -> DataFrame:
    """``use(ids, tokens, answers)`` for every block, where ``answers(column)`` gives the counts of its keys."""
    def handle(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("part")

        def counts(column: str) -> np.ndarray:
            return np.concatenate([_numbers(c, n) for c, n in zip(found.column(column), found.column("n").to_pylist())]).astype(float)

        docs = _unpack(block.column("docs")[0])
        return use(docs.column("id"), _Tokens(docs.column("text")), counts)

    return (blocks.select("block", "docs").groupBy("block")
            .cogroup(answers.select("block", "part", "n", "counted", "fitted").groupBy("block")).applyInArrow(handle, schema))


# ---------------------------------------------------------------- the model


def _level(count: np.ndarray) -> np.ndarray:
    """0 for an unseen token, else one more for each doubling of its count."""
    return np.frexp(count)[1].clip(0, _LEVELS - 1)


def _estimates(tokens: _Tokens, counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the level of the one before it, its share of that one's followers and of all tokens."""
    word = counts[tokens.word]
    end = np.searchsorted(tokens.keys, _END & ~_PAIR)
    before = np.concatenate([[counts[end]], word[:-1]])
    return _level(before), counts[tokens.pair] / np.maximum(before, 1), word / max(total, 1)


def _learn_weights(blocks: DataFrame, answers: DataFrame, totals: dict) -> np.ndarray:
    """For every level the weights of an even share, of the word's own share and of its share after the token before.

    The tokens held back are grouped by level and by both shares, in steps of a
    quarter of a doubling.  The size of that table doesn't depend on the corpus.
    """
    tokens, words = totals["fitted_tokens"], totals["fitted_words"]

    def observe(ids: pa.ChunkedArray, found: _Tokens, counts) -> pa.Table:
        level, after, alone = _estimates(found, counts("fitted"), tokens)
        with np.errstate(divide="ignore"):
            steps = [np.where(p > 0, np.round(-_STEPS * np.log2(p)), -1).astype(np.int64) for p in (after, alone)]
        rows, n = np.unique(np.stack([level, *steps]), axis=1, return_counts=True)
        return pa.table({"level": rows[0], "after": rows[1], "alone": rows[2], "n": n.astype(np.int64)})

    seen = (_with_counts(blocks.where("tuning"), answers.where("tuning"), observe, "level long, after long, alone long, n long")
            .groupBy("level", "after", "alone").agg(F.sum("n").alias("n")).toPandas())
    return fit_weights(seen["level"].to_numpy(int), np.stack([
        np.full(len(seen), 1 / (words + 1)),
        *[np.where(seen[c] < 0, 0.0, 2.0 ** (-seen[c].to_numpy(float) / _STEPS)) for c in ("alone", "after")]]), seen["n"].to_numpy(float))


def fit_weights(level: np.ndarray, estimates: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights that make ``n`` held-back tokens most likely, by level, with one token's worth of even weights added."""
    weights = np.full((_LEVELS, len(estimates)), 1 / len(estimates))
    for _ in range(rounds):
        share = weights[level].T * estimates
        share *= n / np.maximum(share.sum(axis=0), 1e-300)
        used = np.stack([np.bincount(level, s, _LEVELS) for s in share], axis=1) + 1 / len(estimates)
        weights = used / used.sum(axis=1, keepdims=True)
    return weights


def _scorer(weights: np.ndarray, words: int, total: int):
    def score(ids: pa.ChunkedArray, tokens: _Tokens, counts) -> pa.Table:
        counted = counts("counted")
        word = counted[tokens.word]
        level, after, alone = _estimates(tokens, counted, total)
        even, own, following = weights[level].T
        mixed = even / (words + 1) + own * alone + following * after
        base = np.log10((word + 0.1) / (total + 0.1 * (words + 1)))
        return pa.table({
            "id": ids, "n_tokens": tokens.lengths.astype(np.int64), "n_known": tokens.per_text((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(ids), total, np.int64), "base_score": tokens.per_text(base),
            "score": tokens.per_text(np.log10(mixed))})
    return score
