"""Personal data in texts: exact patterns, joined by a skip-chain random field.

Emails, IP addresses, payment card and phone numbers are found by pattern.
What the patterns miss, such as a number written without its prefix the second
time, is left to a conditional random field over the tokens that hold a digit
or an at sign.  Neighbouring tokens share a potential.  Every value that a pattern
found is a node of its own, tied to all its repeats in the text however far
away.  Messages between tokens and values settle what each repeat is: how far
repeats agree is learned, and what a token looks like, or the word before it, can
outvote it.  A repeat that ends up as personal data adds a span.  The patterns'
own finds are fixed labels and always stay.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
# A find: kind, start and end in code points, end exclusive.
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"[^\s0-9@]*+[0-9@]\S*")
# Tokens and gaps that a number written in groups is made of.
_GROUP = re.compile(r"[+0-9().-]+")
_GAP = re.compile(r"[ ().-]{1,3}")
# Digits that tell a number from others, and the most that one has.
_LEAST_DIGITS, _MOST_DIGITS = 7, 19
# Before any repeats are seen: as if this many had been, of which this share agreed.
_LINKS, _AGREED = 20, 0.98
# The least log potential of a repeat that disagrees with its value.
_DISAGREE = -5.0
# The most log potential of neighbours: most stand apart and say little of each other.
_NEIGHBOUR = 0.25
_WORD_BEFORE = re.compile(r"([^\W\d_]{1,20})[\s:.#(=+-]*$")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, at sign and dotted domain, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """All finds of the patterns, by kind and then by start."""
    out: list[Span] = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.groups()]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                out.append((3, *m.span()))
    return out


def described(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _tokens(text: str) -> list[tuple[int, int, str]]:
    """Tokens with a digit or at sign, without the punctuation around them."""
    out = []
    for m in _TOKEN.finditer(text):
        word = m[0]
        left = len(word) - len(word.lstrip("([{<\"'.,;:!?#$%&*"))
        core = word[left:].rstrip(")]}>\"'.,;:!?#$%&*")
        if core:
            out.append((m.start() + left, m.start() + left + len(core), core))
    return out


def _features(text: str, tokens: list[tuple[int, int, str]], k: int, core: str | None = None) -> tuple[str, ...]:
    """What a token looks like, and what stands before it; with ``core`` as if that were written there."""
    start, _, own = tokens[k]
    core = core or own
    word = _WORD_BEFORE.search(text, max(0, start - 30), start)
    digits = len(_NOT_DIGIT.sub("", core))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", core))[:12]
    return (f"digits={min(digits, 20)}", f"shape={shape}", f"at={'@' in core}", f"dots={min(core.count('.'), 4)}",
            f"letters={any(c.isalpha() for c in core)}", f"before={tokens[k - 1][2][:1] if k else ''}",
            f"word={word[1].lower() if word else ''}")


def _unsigned(text: str, tokens: list[tuple[int, int, str]], base: list[Span]) -> Iterator[tuple[int, int, str]]:
    """Finds as they'd be written where no pattern sees them: label, first token, and digits with and without a country code."""
    first = {start: k for k, (start, _, _) in enumerate(tokens)}
    for kind, start, end in base:
        if KINDS[kind] in ("card", "phone") and start in first:
            number = _NOT_DIGIT.sub("", text[start:end])
            for code in range(4 if KINDS[kind] == "phone" else 1):
                yield kind, first[start], number[code:]


@dataclass
class FieldModel:
    """Log potentials of features, of neighbouring labels and of a value's label with its repeats'."""

    features: dict[str, np.ndarray]
    prior: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def node(self, names: tuple[str, ...]) -> np.ndarray:
        looks = sum((self.features[f] for f in names if f in self.features), np.zeros(OTHER + 1))
        return self.prior + looks.clip(-4, 4)


def _numbers(text: str, tokens: list[tuple[int, int, str]]) -> Iterator[tuple[str, int, int]]:
    """Values that tokens may write, with the first and last token of each: addresses, and numbers in any grouping."""
    digits = [_NOT_DIGIT.sub("", core) for _, _, core in tokens]
    for last, (_, _, core) in enumerate(tokens):
        if "@" in core:
            yield core.lower(), last, last
            continue
        number, first = digits[last], last
        while len(number) <= _MOST_DIGITS:
            if len(number) >= _LEAST_DIGITS:
                yield number, first, last
            if not (first and _GROUP.fullmatch(tokens[first][2]) and _GROUP.fullmatch(tokens[first - 1][2])
                    and _GAP.fullmatch(text, tokens[first - 1][1], tokens[first][0])):
                break
            first -= 1
            number = digits[first] + number


@dataclass
class Values:
    """What patterns found in a text: the kinds of each value's finds, and (value, token) for its other mentions."""

    kinds: list[list[int]]
    repeats: list[tuple[int, int]]


def _values(text: str, tokens: list[tuple[int, int, str]], labels: list[int], base: list[Span]) -> Values:
    """Values of emails, cards and phones; digits of an IP address may be anyone's.

    A number is repeated by its whole digits or by its last ones alone, with a
    leading 0 or without.  A longer number that merely ends alike is another one.
    """
    numbers: dict[str, int] = {}
    endings: dict[str, int] = {}
    kinds: list[list[int]] = []
    for kind, start, end in base:
        if KINDS[kind] == "ip":
            continue
        address = KINDS[kind] == "email"
        value = text[start:end].lower() if address else _NOT_DIGIT.sub("", text[start:end])
        at = numbers.setdefault(value, len(kinds))
        if at == len(kinds):
            kinds.append([])
            for size in range(_LEAST_DIGITS, len(value) + 1) if not address else [len(value)]:
                endings.setdefault(value[-size:], at)
        kinds[at].append(kind)
    repeats = {(at, k) for value, first, last in _numbers(text, tokens)
               for at in [endings.get(value, endings.get(value.lstrip("0")))] if at is not None
               for k in range(first, last + 1) if labels[k] == OTHER}
    return Values(kinds, sorted(repeats))


def _labels(tokens: list[tuple[int, int, str]], spans: list[Span]) -> list[int]:
    """The kind of the first pattern find that each token overlaps."""
    out, ordered, first = [], sorted(spans, key=lambda s: s[1]), 0
    reach = np.maximum.accumulate([s[2] for s in ordered]) if ordered else []
    for start, end, _ in tokens:
        while first < len(ordered) and reach[first] <= start:
            first += 1
        k = first
        while k < len(ordered) and ordered[k][1] < end and ordered[k][2] <= start:
            k += 1
        out.append(ordered[k][0] if k < len(ordered) and ordered[k][1] < end else OTHER)
    return out


def train(docs: DataFrame, text_col: str = "text", max_texts: int = 5000) -> FieldModel:
    """Learn the potentials from about ``max_texts`` texts, labelled by the patterns.

    Texts are picked by their hash.  Potentials are smoothed log ratios of
    counts, so that a feature never seen says nothing.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1 << 20, (max_texts << 20) // max(texts.count(), 1) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py()
                tokens, base = _tokens(text), base_spans(text)
                labels = _labels(tokens, base)
                values = _values(text, tokens, labels, base)
                # Nothing says what a bare repeat of a find is, so it teaches nothing.
                unsure = {k for _, k in values.repeats}
                looks = [(label, k, None) for k, label in enumerate(labels) if k not in unsure]
                seen.update(f"label {label}" for label, _, _ in looks)
                for label, k, core in [*looks, *_unsigned(text, tokens, base)]:
                    seen[f"looks {label}"] += 1
                    seen.update(f"feature {label} {name}" for name in _features(text, tokens, k, core))
                seen.update(f"chain {a} {b}" for k, (a, b) in enumerate(zip(labels, labels[1:]))
                            if k not in unsure and k + 1 not in unsure)
                seen.update(f"link {a} {b}" for kinds in values.kinds for a, b in zip(kinds, kinds[1:]))
                others = Counter(value for value, first, last in _numbers(text, tokens)
                                 if first == last and labels[last] == OTHER and last not in unsure)
                seen[f"link {OTHER} {OTHER}"] += sum(n - 1 for n in others.values())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(seen.values(), pa.int64())],
                                         ["what", "n"])

    counts = (texts.where(F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1 << 20)) < share)
              .mapInArrow(count, "what string, n long").groupBy("what").agg(F.sum("n").alias("n"))
              .where("n > 1 or what not like 'feature%'").collect())
    n = {row["what"]: row["n"] for row in counts}
    prior = np.array([n.get(f"label {k}", 0) for k in range(OTHER + 1)]) + 1.0
    features: dict[str, np.ndarray] = {}
    for what, times in n.items():
        if what.startswith("feature "):
            _, label, name = what.split(" ", 2)
            features.setdefault(name, np.zeros(OTHER + 1))[int(label)] = times
    looks = np.array([n.get(f"looks {k}", 0) for k in range(OTHER + 1)]) + 1.0
    features = {name: np.log((c + looks / looks.sum()) / (looks + 1)) - np.log((c.sum() + 1) / (looks.sum() + 1))
                for name, c in features.items()}

    share = prior / prior.sum()
    expected = np.outer(share, share)
    chain = np.array([[n.get(f"chain {a} {b}", 0) for b in range(OTHER + 1)] for a in range(OTHER + 1)], float)
    chain = chain + chain.T + expected
    chain = np.log((chain + 0.1 * expected) / chain.sum()) - np.log(expected)
    links = np.array([[n.get(f"link {a} {b}", 0) for b in range(OTHER + 1)] for a in range(OTHER + 1)], float)
    links = links + links.T + _LINKS * (_AGREED * np.eye(OTHER + 1) + (1 - _AGREED) * share)
    skip = np.log(links / links.sum(axis=1, keepdims=True) / share).clip(_DISAGREE)
    # Features overlap, so each counts for a part of its weight only.
    return FieldModel({k: v / 3 for k, v in features.items()}, np.log(share), (chain / 3).clip(-_NEIGHBOUR, _NEIGHBOUR), skip)


def infer(model: FieldModel, text: str, tokens: list[tuple[int, int, str]], fixed: list[int], values: Values,
          rounds: int = 8) -> dict[int, np.ndarray]:
    """Label probabilities of every token that repeats a value, after ``rounds`` of message passing.

    ``fixed`` holds the labels that patterns have set; the others are free.  Tokens
    further from all repeats than messages get are left out.
    """
    asked = sorted({k for _, k in values.repeats})
    near = sorted({j for k in asked for j in range(max(0, k - rounds), min(len(tokens), k + rounds + 1))})
    place = {k: i for i, k in enumerate(near)}
    nodes = np.full((len(near) + len(values.kinds), OTHER + 1), -50.0)
    for i, k in enumerate(near):
        if fixed[k] == OTHER:
            nodes[i] = model.node(_features(text, tokens, k))
        else:
            nodes[i, fixed[k]] = 0.0
    for i, kinds in enumerate(values.kinds, len(near)):
        nodes[i] = model.prior + model.skip[kinds].sum(axis=0)
    chained = [(i, i + 1) for i in range(len(near) - 1) if near[i] + 1 == near[i + 1]]
    linked = [(place[k], len(near) + at) for at, k in values.repeats]
    a, b = np.array(chained + linked).T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    back = np.roll(np.arange(len(source)), len(a))
    # Rows are the sender's labels.
    potentials = np.concatenate([np.repeat(model.chain[None], len(chained), axis=0), np.repeat(model.skip.T[None], len(linked), axis=0),
                                 np.repeat(model.chain[None], len(chained), axis=0), np.repeat(model.skip[None], len(linked), axis=0)])
    # All repeats of a value have one vote together, so that many unsure ones don't overrule its finds.
    votes = np.where(target < len(near), 1.0, 1.0 / np.bincount(target, minlength=len(nodes))[target])[:, None]
    messages = np.zeros((len(source), OTHER + 1))
    for _ in range(rounds):
        belief = nodes.copy()
        np.add.at(belief, target, messages)
        out = (belief[source] - messages[back])[:, :, None] + potentials
        top = out.max(axis=1)
        new = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * votes * (new - new.max(axis=1, keepdims=True))
    belief = nodes.copy()
    np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    belief /= belief.sum(axis=1, keepdims=True)
    return {k: belief[place[k]] for k in asked}


def all_spans(model: FieldModel, text: str, base: list[Span], sure: float = 0.9) -> list[Span]:
    """The patterns' finds and the tokens that the field adds to them."""
    tokens = _tokens(text) if base else []
    # Without a find there is nothing that another token could agree with.
    if not tokens:
        return base
    fixed = _labels(tokens, base)
    values = _values(text, tokens, fixed, base)
    if not values.repeats:
        return base
    chances = infer(model, text, tokens, fixed, values)
    added: list[Span] = []
    before = -2
    for k, chance in chances.items():
        kind, (start, end, _) = int(chance[:OTHER].argmax()), tokens[k]
        if chance[kind] < sure:
            continue
        if before == k - 1 and added[-1][0] == kind and _GAP.fullmatch(text, added[-1][2], start):
            # Groups of one number are one span.
            start = added.pop()[1]
        added.append((kind, start, end))
        before = k
    return sorted(base + added) if added else base


def find_personal_data(docs: DataFrame, model: FieldModel, id_col: str = "doc_id", text_col: str = "text",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts and places of the personal data in every whole text.

    Returns ``id_col``, the columns ``keep``, ``n_email, n_ip, n_card, n_phone``
    (finds of the patterns), ``base_sha256`` (SHA-256 of those finds as
    ``kind:start:end``, comma-joined) and ``spans`` (all finds in that form,
    those of the random field included).  Null texts are empty.
    """
    rows = docs.select(id_col, *keep, F.col(text_col).alias("_text"))
    counts = [F.lit(0).cast("long").alias(f"n_{kind}") for kind in KINDS]
    schema = rows.select(id_col, *keep, *counts, F.lit("").alias("base_sha256"), F.lit("").alias("spans")).schema
    sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = cloudpickle.loads(sent.value)
        for batch in batches:
            found = [[] for _ in range(OTHER + 2)]
            for value in batch.column(batch.num_columns - 1):
                text = value.as_py() or ""
                base = base_spans(text)
                kinds = Counter(kind for kind, _, _ in base)
                for kind in range(OTHER):
                    found[kind].append(kinds[kind])
                found[OTHER].append(hashlib.sha256(described(base).encode()).hexdigest())
                found[OTHER + 1].append(described(all_spans(field, text, base)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in found[:OTHER]),
                 *(pa.array(x, pa.string()) for x in found[OTHER:])], schema.names)

    return rows.mapInArrow(run, schema)


def redact(docs: DataFrame, model: FieldModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every find in ``text_col`` replaced by its kind, as in ``<EMAIL>``; nulls stay null."""
    sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = cloudpickle.loads(sent.value)
        for batch in batches:
            clean = [None if value.as_py() is None else _redacted(field, value.as_py()) for value in batch.column(at)]
            yield batch.set_column(at, text_col, pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def _redacted(model: FieldModel, text: str) -> str:
    out, done = [], 0
    for kind, start, end in sorted(all_spans(model, text, base_spans(text)), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
