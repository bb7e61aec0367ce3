"""What the random field adds to the patterns' finds.  All names and numbers are made up for these tests."""

from __future__ import annotations

import random
import re

from tickframe.llm import pii

DOCS = "doc_id long, text string"


def _model(spark, word: str):
    """Learned from texts in which bare numbers of eleven digits follow ``word``."""
    rng = random.Random(3)
    texts = [f"call +1 {rng.randint(200, 999)} {rng.randint(200, 999)} {rng.randint(1000, 9999)} today, "
             f"{word} {rng.randint(10**10, 10**11 - 1)}, 12 pens and 3 cups" for _ in range(300)]
    return pii.train(spark.createDataFrame(list(enumerate(texts)), DOCS))


def _added(model, text: str) -> list[str]:
    base = pii.base_spans(text)
    return [text[a:b] for kind, a, b in pii.all_spans(model, text, base) if (kind, a, b) not in base]


def test_repeats_are_found_at_any_distance_unless_looks_speak_against_them(spark):
    orders = _model(spark, "order")
    far = " and 7 more words" * 3000
    for text in ("call +1 555 010 7788 or 15550107788", f"call +1 555 010 7788{far} or call 555 010 7788 then",
                 "from me@mail.example, to ME@mail.example"):
        base = pii.base_spans(text)
        assert len(base) + len(_added(orders, text)) == 2, text
    # A longer number that ends alike is another number.
    assert _added(orders, "call +1 (555) 010-7788, invoice 20240107788") == []


def test_what_is_learned_decides(spark):
    text = "call +1 555 010 7788 today, order 15550107788, 12 pens"
    assert _added(_model(spark, "order"), text) == []
    assert _added(_model(spark, "shelf"), text) == ["15550107788"]


def test_learned_agreement_decides(spark):
    text = "call +1 555 010 7788 today, or 15550107788, 12 pens"
    model = _model(spark, "order")
    assert _added(model, text) == ["15550107788"]
    model.skip[:] = 0
    assert _added(model, text) == []


def _plain(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are written down, without any care for speed."""
    def digits(found: str) -> list[int]:
        return [int(c) for c in found if c in "0123456789"]

    def luhn(found: str) -> bool:
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits(found)))) % 10 == 0

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(m)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, (pattern, valid) in enumerate(patterns)
            for m in re.finditer(pattern, text) if valid(m[0])]


def test_finds_equal_the_plain_patterns_on_random_texts():
    rng = random.Random(8)
    parts = ["+", "1", "25", "4", "0", ".", ".", " ", "-", "@", "a", "b.c", "(", ")", "é", "4111 1111 1111 1111", "10.0.0.", "x@y."]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 24)))
        assert pii.base_spans(text) == _plain(text), text
