"""SentencePiece encoding and decoding by matching all pieces against a suffix array.

Text is cut where no piece of the vocabulary can span, at spaces and line
ends.  The distinct parts of a batch are joined into one text and its suffixes
are sorted.  Every piece is then found by binary search as a range of suffixes,
which gives all its occurrences at once.  Occurrences, sorted by position, are
the edges of a lattice over each part.  The best path is relaxed over them: for
unigram models the path with the highest sum of scores, for BPE models the one
that merging the best-scored neighbours first leads to.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# Marks that a word is cut before, if no piece joins them to a letter.
_MARKS = ".,;:!?#*%&$|)"
# Characters of joined parts matched at once; bounds a task's memory.
_WINDOW = 150_000
# Distinct parts whose pieces a task remembers.
_REMEMBERED = 200_000
_UNKNOWN_PENALTY = 10.0
# Parts with more characters are merged one by one.
_LONG = 1000


def model_bytes(path: str | None = None) -> bytes:
    """Content of a model file; by default the 32,000-piece model in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


class PieceModel:
    """Vocabulary and settings of a SentencePiece model, from the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if not self.bpe and proto.trainer_spec.model_type != proto.trainer_spec.UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or not rules.escape_whitespaces:
            raise ValueError("models that rewrite characters are not supported")
        self.prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.pieces = [p.piece for p in proto.pieces]
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        normal = [k for k, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self.ids = np.array(normal, np.int32)
        self.scores = np.array([proto.pieces[k].score for k in normal])
        self.controls = {k for k, p in enumerate(proto.pieces) if p.type == kinds.CONTROL}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        texts = [self.pieces[k] for k in normal]
        self.longest = max(map(len, texts))
        if any(SPACE in t.lstrip(SPACE) or "\n" in t for t in texts):
            raise ValueError("models with pieces across words are not supported")
        # Characters by rank, in 16 bits; 0 separates parts and 1 is any character in no piece.
        alphabet = sorted(set("".join(texts)))
        self.alphabet = np.array([ord(c) for c in alphabet], np.uint32)
        self.codes = np.zeros((len(texts), -(-self.longest // 8) * 8), np.uint64)
        for row, text in enumerate(texts):
            self.codes[row, :len(text)] = self.ranks(text)
        self.lengths = np.array([len(t) for t in texts], np.int32)
        joined = {b for t in texts for a, b in zip(t, t[1:]) if a.isalpha()}
        free = re.escape("".join(m for m in _MARKS if m not in joined))
        ends = rf"{SPACE}*[^\W\d_]+(?=[{free}])|" if free else ""
        self.parts = re.compile(f"{ends}{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")

    def ranks(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(points == 0x10FFFF, 0, np.where(self.alphabet[at] == points, at + 2, 1)).astype(np.uint64)

    def normalise(self, text: str) -> str:
        if self.trim:
            text = " ".join(x for x in text.split(" ") if x)
        return (" " + text if self.prefix and text else text).replace(" ", SPACE)


_ABSENT = np.uint64(1 << 63)


def _narrow(codes: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Codes by their rank among the ``used`` ones; 0 stays 0 and others are absent."""
    table = np.full(1 << 16, _ABSENT, np.uint64)
    table[used] = np.arange(1, len(used) + 1)
    table[0] = 0
    return table[codes.astype(np.int64)]


def _packed(codes: np.ndarray, bits: int) -> np.ndarray:
    """Rows of codes as columns of 64 bits that sort in the same order."""
    shifts = np.arange(64 - bits, -1, -bits).astype(np.uint64)
    return (codes.reshape(len(codes), -1, len(shifts)) << shifts).sum(axis=2, dtype=np.uint64)


def piece_edges(model: PieceModel, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences of all pieces in a text: start positions, ascending, and piece rows."""
    n, used = len(codes), np.flatnonzero(np.bincount(codes.astype(np.int64), minlength=2))
    # Few characters in the text make for short codes and so for fewer sort keys.
    bits, pieces = (8, _narrow(model.codes, used)) if len(used) < 254 else (16, model.codes)
    present = np.flatnonzero((pieces != _ABSENT).all(axis=1))
    pieces, lengths = pieces[present], model.lengths[present]
    after = np.where(np.arange(pieces.shape[1]) < lengths[:, None], pieces, np.uint64((1 << bits) - 1))
    lows, highs = _packed(pieces, bits), _packed(after, bits)
    text = _narrow(codes, used) if bits == 8 else codes
    each, width = 64 // bits, lows.shape[1]
    padded = np.concatenate([text, np.zeros(each * (width + 1), np.uint64)])
    packed = np.zeros(n + each * width, np.uint64)
    for k in range(each):
        packed = (packed << np.uint64(bits)) | padded[k:k + len(packed)]
    keys = [packed[each * k:each * k + n] for k in range(width)]
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]

    def first(bound: np.ndarray, after: bool) -> np.ndarray:
        """For each piece the number of suffixes before ``bound``, or up to it."""
        low, high = np.zeros(len(bound), np.int64), np.full(len(bound), n, np.int64)
        for _ in range(int(n).bit_length()):
            mid = np.minimum((low + high) // 2, n - 1)
            less, same = np.zeros(len(bound), bool), np.ones(len(bound), bool)
            for column, key in enumerate(keys):
                value = key[mid]
                less |= same & (value < bound[:, column])
                same &= value == bound[:, column]
            below = (less | same if after else less) & (low < high)
            low, high = np.where(below, mid + 1, low), np.where(below, high, np.minimum(mid, high))
        return low

    begin, end = first(lows, False), first(highs, True)
    counts = end - begin
    rows = np.repeat(present, counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = order[np.repeat(begin, counts) + within]
    by_position = np.argsort(starts, kind="stable")
    return starts[by_position], rows[by_position]


def _merge_long(scores: np.ndarray) -> np.ndarray:
    """Starts of the pieces of one long part.  The best pair comes from a heap, so time grows with its length."""
    n, size = len(scores), scores.shape[1] - 1
    # The end of the piece that starts at each place (0 if none does any more) and the start of the one before.
    stop, before = list(range(1, n + 1)), list(range(-1, n))
    pairs = np.flatnonzero(scores[:-1, 2] > -np.inf) if size > 1 else np.empty(0, np.int64)
    waiting = list(zip((-scores[pairs, 2]).tolist(), pairs.tolist(), (pairs + 2).tolist()))
    heapq.heapify(waiting)
    while waiting:
        _, left, end = heapq.heappop(waiting)
        middle = stop[left]
        if not 0 < middle < n or stop[middle] != end:
            continue  # one of the two has been merged since
        stop[left], stop[middle], before[end] = end, 0, left
        for start in (before[left], left):
            if start >= 0 and stop[start] < n:
                reach = stop[stop[start]]
                if reach - start <= size and scores[start, reach - start] > -np.inf:
                    heapq.heappush(waiting, (-float(scores[start, reach - start]), start, reach))
    return np.flatnonzero(stop)


def _relax_merges(scores: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of the pieces after merging, in each part, the best neighbours first."""
    long = ends - begins > _LONG
    found = [begin + _merge_long(scores[begin:end]) for begin, end in zip(begins[long], ends[long])]
    return np.sort(np.concatenate([_merge_short(scores, begins[~long], ends[~long]), *found]))


def _merge_short(scores: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same for many parts at once: each round merges one pair in every part."""
    size = scores.shape[1] - 1
    part = np.repeat(np.arange(len(begins)), ends - begins)
    start = begins[part] + np.arange(len(part)) - np.repeat(np.cumsum(ends - begins) - (ends - begins), ends - begins)
    done = []
    while len(start):
        # The end of a piece that starts at s and of the one after it.
        stop = np.append(start[1:], 0)
        last = np.append(part[1:] != part[:-1], True)
        stop[last] = ends[part[last]]
        after = np.append(stop[1:], 0)
        length = np.where(last, 0, after - start)
        gain = np.where(last | (length > size), -np.inf, scores[start, np.minimum(length, size)])
        heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        best = np.maximum.reduceat(gain, heads)
        sizes = np.diff(np.append(heads, len(part)))
        at = np.flatnonzero((gain == np.repeat(best, sizes)) & (gain > -np.inf))
        if len(at):
            at = at[np.append(True, part[at][1:] != part[at][:-1])]
        settled = np.repeat(best == -np.inf, sizes)
        done.append(start[settled])
        keep = ~settled
        keep[at + 1] = False
        start, part = start[keep], part[keep]
    return np.concatenate(done) if done else start


def _relax_paths(scores: np.ndarray, begins: np.ndarray, ends: np.ndarray, unknown: float) -> np.ndarray:
    """Starts of the pieces on the path of the highest total score through each part."""
    size = scores.shape[1] - 1
    total = np.full(len(scores) + 1, -np.inf)
    back = np.ones(len(scores) + 1, np.int64)
    for offset in range(1, int((ends - begins).max(initial=0)) + 1):
        at = begins[ends - begins >= offset] + offset
        best, length = np.full(len(at), -np.inf), np.ones(len(at), np.int64)
        for step in range(1, min(size, offset) + 1):
            edge = scores[at - step, step]
            if step == 1:
                edge = np.where(edge == -np.inf, unknown, edge)
            value = edge + (total[at - step] if step < offset else 0.0)
            better = value > best
            best, length = np.where(better, value, best), np.where(better, step, length)
        total[at], back[at] = best, length
    starts, at, begin = [], ends[ends > begins], begins[ends > begins]
    while len(at):
        at = at - back[at]
        starts.append(at)
        at, begin = at[at > begin], begin[at > begin]
    return np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)


def encode_parts(model: PieceModel, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces of each part, one after another, and how many each part has."""
    joined = "\U0010ffff".join(parts) + "\U0010ffff"
    codes = model.ranks(joined)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    begins = np.cumsum(lengths + 1) - lengths - 1
    ends = begins + lengths
    starts, rows = piece_edges(model, codes)
    scores = np.full((len(codes), model.longest + 1), -np.inf)
    ids = np.full((len(codes), model.longest + 1), -1, np.int32)
    scores[starts, model.lengths[rows]] = model.scores[rows]
    ids[starts, model.lengths[rows]] = model.ids[rows]
    found = (_relax_merges(scores, begins, ends) if model.bpe
             else _relax_paths(scores, begins, ends, float(model.scores.min()) - _UNKNOWN_PENALTY))
    owner = np.searchsorted(begins, found, "right") - 1
    stop = np.minimum(np.append(found[1:], len(codes)), ends[owner])
    chosen = ids[found, stop - found]
    counts = np.bincount(owner, minlength=len(parts))
    if (chosen >= 0).all():
        return chosen, counts
    # Characters in no piece: their bytes where the model has pieces for them.
    spelled: list[int] = []
    counts = np.zeros(len(parts), np.int64)
    previous = None
    for piece, at, part in zip(chosen.tolist(), found.tolist(), owner.tolist()):
        if piece >= 0:
            new = [piece]
        elif model.bytes:
            new = [model.bytes[b] for b in joined[at].encode("utf-8", "replace")]
        else:  # neighbouring unknown characters are one piece
            new = [] if previous == (at - 1, part) else [model.unknown]
            previous = at, part
        spelled += new
        counts[part] += len(new)
    return np.array(spelled, np.int32), counts


class Encoder:
    """Encodes texts and remembers the pieces of parts it has met."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        window, size = [], 0
        ids, counts = [self.ids], []
        for k, part in enumerate(parts):
            window.append(part)
            size += len(part) + 1
            if size >= _WINDOW or k == len(parts) - 1:
                found, each = encode_parts(self.model, window)
                ids.append(found)
                counts.append(each)
                window, size = [], 0
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > _REMEMBERED:
            self.forget()
        cut = [self.model.parts.findall(self.model.normalise(text)) for text in texts]
        new = {part for parts in cut for part in parts if part not in self.known}
        if new:
            self._learn(sorted(new))
        out = []
        for parts in cut:
            at = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
            begins, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
            shift = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
            out.append(self.ids[shift + np.arange(len(shift))])
        return out


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text that a sequence of piece ids stands for."""
    if not hasattr(model, "spelled"):
        byte = {k: bytes([b]) for b, k in model.bytes.items()}
        model.spelled = [b"" if k in model.controls else byte.get(k, b" \xe2\x81\x87 " if k == model.unknown
                                                                 else p.replace(SPACE, " ").encode())
                         for k, p in enumerate(model.pieces)]
    text = b"".join(map(model.spelled.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if model.prefix and text.startswith(" ") else text


def _texts_at_once(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in lists of bounded length; null is empty."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= 4 * _WINDOW:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, model_file: bytes, keep: list[str], text_col: str = "text",
                     verify: bool = False) -> DataFrame:
    """The columns ``keep`` with ``ids`` and ``n_pieces`` of every whole text.

    ``model_file`` is the content of a SentencePiece model.  Null and empty
    texts have no pieces.  With ``verify`` the ids are decoded again and
    ``exact`` says whether they give the text back.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    checks = [F.lit(True).alias("exact")] if verify else []
    schema = rows.select(*keep, F.array(F.lit(0)).alias("ids"), F.lit(0).cast("long").alias("n_pieces"), *checks).schema
    sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(PieceModel(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(cloudpickle.loads(sent.value))
            first = 0
            for texts in _texts_at_once(batch.column(len(keep))):
                found = encoder.encode(texts)
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                exact = [pa.array([decode_ids(encoder.model, ids) == text for ids, text in zip(found, texts)],
                                  pa.bool_())] if verify else []
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(texts)) for c in batch.columns[:-1]),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32())), pa.array(sizes), *exact],
                    schema.names)
                first += len(texts)

    return rows.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model_file: bytes, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The columns ``keep`` with the ``text`` that each row's ids stand for; null ids give an empty text."""
    rows = encoded.select(*keep, F.col(ids_col).alias("_ids"))
    schema = rows.select(*keep, F.lit("").alias("text")).schema
    sent = encoded.sparkSession.sparkContext.broadcast(cloudpickle.dumps(PieceModel(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = model or cloudpickle.loads(sent.value)
            texts = [decode_ids(model, ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else ())
                     for ids in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(run, schema)
