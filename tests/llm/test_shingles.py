"""Memory of hashing word shingles, on made-up words."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tickframe.llm.shingles import shingle_sets


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{k * j}" for j in range(200)) for k in range(2500)])
    assert texts.nbytes > 2_000_000
    tracemalloc.start()
    sizes = [len(hashes) for hashes in shingle_sets(texts, 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sizes) == 2500 and set(sizes[1:]) == {196}
    assert peak < 16_000_000
