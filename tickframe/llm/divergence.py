"""How far the word use of a language's sources differs, source by source and term by term.

A term's share of a source, in billionths, depends only on how often it occurs
there.  So terms with equal counts are handled together: for every source and
count a bitmap holds the ids of its terms.  Two bitmaps' AND counts the terms
that have one count here and another there, and each such cell adds that many
times one divergence.  Terms absent from a source have no bitmap; their cells
are what is left over: with a term absent from both as the starting point, each
source's own terms and then the shared ones are put right.

All figures are whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.operators.ordering import number_rows
from tickframe.operators.trades import rank_rows

# Documents of a language that a term must occur in to be compared.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Distinct terms that a task counts before it hands them on.
_TERMS_HELD = 200_000
# Term ids in one bitmap, and bitmaps of consecutive ids that one group compares.
_BITS = 64
_WORDS = 16
# Letters stay, A to Z in lower case, and bytes of characters beyond ASCII; the rest parts terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source with the other sources of its language, and with the language as a whole.

    Returns ``lang, source, part, item, value, rank``.  In part 'pair' ``item`` is
    another source and ``value`` their divergence over all terms; in part 'term'
    it is one of the ``top`` terms that the source uses more than its language
    does.  Ranks count from the greatest value, ties by the item's text.

    Terms are runs of letters, with A to Z in lower case, that occur in at least
    ``min_documents`` documents of the language.  A share is (count + 2) out of all
    counts plus 2 for each term; a divergence is (p - q)^2 / (p + q), cut to a whole
    number.  Null counts as empty text in every column; a source without any
    text is compared like the others.  Repeated rows count as often as they are
    given.  An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = rows.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    vocabulary = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"))
                  .where(F.col("documents") >= min_documents).drop("documents"))
    numbered = stored(number_rows(stored(vocabulary, "vocabulary"), "term", "id", within="lang"), "numbered-terms")
    kept = stored(counts.drop("documents").join(numbered, ["lang", "term"]), "kept-terms")

    langs = numbered.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = stored(rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0, ["size", "terms", "lang_size"])
                    .withColumn("none", _share(F.lit(0), F.col("size"), F.col("terms"))), "sources")
    return _pairs(kept, groups).unionByName(_terms(kept, groups, top))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, for each language and source."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def hand_on() -> pa.RecordBatch:
        rows = [(lang, source, term.decode(), n, documents[term])
                for (lang, source), (terms, documents) in found.items() for term, n in terms.items()]
        found.clear()
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                          ["lang", "source", "term", "n", "documents"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            lang, source, text = lang.as_py(), source.as_py(), text.as_py()
            terms, documents = found.setdefault((lang, source), (Counter(), Counter()))
            words = text.translate(_LETTERS).split()
            held -= len(terms)
            terms.update(words)
            documents.update(set(words))
            held += len(terms)
            if held > _TERMS_HELD:
                yield hand_on()
                held = 0
    yield hand_on()


def _whole_quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, size: Column, terms: Column) -> Column:
    """A term's share in billionths, from 1; null where there are no terms."""
    places = (count + 2).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + _whole_quotient(places, F.nullif(size + 2 * terms, F.lit(0)).cast("decimal(38,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return _whole_quotient((p - q) * (p - q), p + q)


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    place = F.col("id") - 1
    word = F.floor(place / F.lit(_BITS)).cast("long")
    bitmaps = (kept.groupBy("lang", "source", "n", word.alias("word"))
               .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % _BITS).cast("int"))).alias("bits"))
               .join(groups, ["lang", "source"])
               .select("lang", "source", "word", "bits", _share(F.col("n"), F.col("size"), F.col("terms")).alias("share"), "none"))
    bitmaps = stored(bitmaps, "count-bitmaps")
    shared = (bitmaps.withColumn("stretch", F.floor(F.col("word") / F.lit(_WORDS)))
              .groupBy("lang", "stretch").applyInArrow(_shared_cells, "lang string, source string, item string, value long"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    neither = (groups.join(other, "lang").where("source <> item")
               .select("lang", "source", "item", (F.col("terms") * F.coalesce(
                   _divergence(F.col("none"), F.col("item_none")), F.lit(0))).alias("value")))
    # Terms of one source, taken as absent from the other: one row for each share that occurs.
    own = (bitmaps.groupBy("lang", "source", "share", "none").agg(F.sum(F.bit_count("bits").cast("long")).alias("n"))
           .join(other, "lang").where("source <> item")
           .select("lang", "source", "item", (F.col("n") * (
               _divergence(F.col("share"), F.col("item_none")) - _divergence(F.col("none"), F.col("item_none")))).alias("value"))
           .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    parts = neither.unionByName(_both_ways(own)).unionByName(_both_ways(shared))
    value = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(value, "pair", None)


def _both_ways(pairs: DataFrame) -> DataFrame:
    """The same value for (a, b) and (b, a)."""
    return pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def _shared_cells(bitmaps: pa.Table) -> pa.Table:
    """What terms that two sources share add to their divergence, beyond both counted as absent from the other."""
    order = bitmaps.sort_by("word")
    names, source = np.unique(np.array(order.column("source").to_pylist(), object), return_inverse=True)
    word, share, none = (order.column(c).to_numpy() for c in ("word", "share", "none"))
    bits = order.column("bits").to_numpy().view(np.uint64)
    values: dict[int, int] = {}
    for rows in np.split(np.arange(len(word)), np.flatnonzero(np.diff(word)) + 1):
        for first in range(0, len(rows), 1024):
            a = rows[first:first + 1024]
            joint = np.bitwise_count(bits[a][:, None] & bits[rows][None, :])
            i, j = np.nonzero(joint)
            n, i, j = joint[i, j].astype(np.int64), a[i], rows[j]
            once = source[i] < source[j]
            n, i, j = n[once], i[once], j[once]
            change = sum(sign * ((p - q) ** 2 // (p + q)) for sign, p, q in (
                (1, share[i], share[j]), (-1, share[i], none[j]), (-1, none[i], share[j]), (1, none[i], none[j])))
            pairs, place = np.unique(source[i] * len(names) + source[j], return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, place, n * change)
            for pair, value in zip(pairs.tolist(), sums.tolist()):
                values[pair] = values.get(pair, 0) + value
    lang = order.column("lang")[0].as_py()
    return pa.table({
        "lang": pa.array([lang] * len(values), pa.string()),
        "source": pa.array([names[pair // len(names)] for pair in values], pa.string()),
        "item": pa.array([names[pair % len(names)] for pair in values], pa.string()),
        "value": pa.array(list(values.values()), pa.int64())})


def _terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms whose share in a source is above that in its language, by their divergence."""
    p = _share(F.col("n"), F.col("size"), F.col("terms"))
    q = _share(F.col("total"), F.col("lang_size"), F.col("terms"))
    used = (kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
            .where("p > q").select("lang", "source", "item", _divergence(F.col("p"), F.col("q")).alias("value")))
    return _ranked(used, "term", top)


def _ranked(values: DataFrame, part: str, top: int | None) -> DataFrame:
    order = [F.desc("value"), F.asc("item")]
    if top is None:
        ranked = values.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    else:
        ranked = rank_rows(values, order, top, ["lang", "source"])
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
