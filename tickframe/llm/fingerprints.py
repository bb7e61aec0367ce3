"""Merkle fingerprints of documents: equal roots mean equal texts, and branches locate edits.

A text's lines are its paragraphs.  Paragraphs are cut into pieces of up to
:data:`PIECE_CHARS` characters at word ends, so that an edit inside a long
paragraph stays local.  Pieces are hashed, a paragraph's hash covers those of
its pieces, a section's hash covers its paragraphs, and the root is a SHA-256
over the sections and the length.  A section ends after a paragraph whose hash
falls in a fixed eighth of all values, so sections line up again after an
insertion.

A fingerprint is text: ``root:section(paragraph(piece,...)...)...`` with the
hashes in hexadecimal.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.ordering import range_buckets

# Characters of a piece, before it is extended to the end of its last word, as far as that
# is near, and characters that must be left for a piece after it.
PIECE_CHARS = 64
_WORD_REST = 32
_LEAST_CHARS = 16
_SECTION_ENDS = 8


def _hash(value: Column) -> Column:
    """Eight hexadecimal digits."""
    return F.lpad(F.lower(F.hex(F.xxhash64(value).bitwiseAND(0xFFFFFFFF))), 8, "0")


def fingerprint(text: Column) -> Column:
    """The Merkle tree of a text as one string; null counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    pieces = F.regexp_replace(text, rf"([^\n]{{{PIECE_CHARS}}}\S{{0,{_WORD_REST}}}+)(?=[^\n]{{{_LEAST_CHARS}}})", "$1\u0001")

    def paragraph(line: Column) -> Column:
        leaves = F.array_join(F.transform(F.split(line, "\u0001"), _hash), ",")
        return F.concat(_hash(leaves), F.lit("("), leaves, F.lit(")"))

    body = F.array_join(F.transform(F.split(pieces, "\n"), paragraph), "")
    # A section runs up to a paragraph whose hash starts with 0 or 1.
    sections = F.split(F.regexp_replace(body, r"(?<![^)])([01][0-9a-f]{7}\([0-9a-f,]*\))", "$1;"), ";")
    tree = F.array_join(F.transform(F.filter(sections, lambda s: s != ""),
                                    lambda s: F.concat(_hash(s), F.lit("["), s, F.lit("]"))), "")
    return F.concat(F.sha2(F.concat_ws("|", F.sha2(text, 256), tree), 256), F.lit(":"), tree)


def leaves(fp: Column) -> Column:
    """The piece hashes of a fingerprint, in order."""
    return F.regexp_extract_all(fp, F.lit(r"([0-9a-f]{8})(?=[,)])"), F.lit(1))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct pieces that two fingerprints have in common, 0 to 1.

    Equal roots give 1 without a look at the branches.
    """
    ours, theirs = F.array_distinct(leaves(a)), F.array_distinct(leaves(b))
    common = F.size(F.array_intersect(ours, theirs))
    return (F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), 1.0)
            .otherwise(common / F.greatest(F.size(ours) + F.size(theirs) - common, F.lit(1))))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``a`` that ``b`` doesn't hold."""
    def hashes(fp: Column) -> Column:
        return F.regexp_extract_all(fp, F.lit(r"([0-9a-f]{8})\("), F.lit(1))
    return F.filter(F.transform(hashes(a), lambda h, i: F.when(~F.array_contains(hashes(b), h), i)),
                    lambda i: i.isNotNull())


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents, of an edited copy of each and their likeness.

    The edit puts the start of the next document, by descending id, in place of
    the last third of the text; after the smallest id comes the largest again.
    Returns ``id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited`` and ``near_next``.

    Documents are dealt to ranges of ids, and only the first text of each range
    is looked up by another, so no task sees more than its range.  Null texts
    are empty.  Rows with equal ids are taken in the order of their texts and
    null ids come last.  A single document is its own next one.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .withColumn("fingerprint", fingerprint(F.col("text"))))
    ranges = range_buckets(texts, "id")
    following = F.struct("text", "fingerprint")
    own = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("id"), F.asc("text"))
    # The first row of each range follows the last row of the range above it.
    down = F.struct(F.col("id").isNull(), -F.col("id").cast("decimal(20,0)"), F.col("text"))
    heads = ranges.groupBy("bucket").agg(F.min_by(following, down).alias("head"))
    turn = Window.orderBy(F.desc("bucket"))
    turns = heads.select(F.col("bucket").alias("above"), F.coalesce(
        F.lead("bucket").over(turn), F.first("bucket").over(turn)).alias("bucket"))
    next_heads = heads.join(turns, "bucket").select(F.col("above").alias("bucket"), "head")
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    return (ranges.withColumn("next", F.lead(following).over(own))
            .join(next_heads, "bucket")
            .withColumn("next", F.coalesce("next", "head"))
            .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n - cut),
                                           F.substring(F.col("next.text"), F.lit(1), cut)))
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select(F.col("id").alias(id_col), n.cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next")))
