"""The operators of this package applied to stored tables of documents and pages.

Every job takes the session and a folder of tables and reads its whole table.
Labels are learned from one part of the documents, chosen by a checksum of the
id; the rest is marked ``held_out``, so that accuracy can be measured on it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import archives, divergence, fingerprints, language, likelihood, mixing, neighbours, pieces, pii, quality, similar_text, site_text
from tickframe.session import fresh_path
from tickframe.sources.tables import read_table

# The result of source_divergence in DuckDB SQL.
SOURCE_DIVERGENCE_SQL = (Path(__file__).parent / "source_divergence.sql").read_text()


def _fold(key: Column, folds: int) -> Column:
    """A stable number from 0 to folds - 1 for each id."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(F.col("doc_id"), 5) == 0)
    model = language.train(docs.where("not held_out"))
    return language.identify(docs, model, ["doc_id", "held_out"])


def document_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprint of every document, compared with an edited copy and its neighbour."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str, docs: DataFrame) -> quality.RuleEnsemble:
    """Rules learned from the labelled documents outside the held-out quarter."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    training = docs.where(_fold(F.col("doc_id"), 4) != 2).select("doc_id", "text")
    return quality.train(training.join(labels, "doc_id"))


# Score from which a document counts as good.
GOOD = 0.7


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality_rules(spark, folder, docs))
    return scored.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The reading list of documents that brings sources to tempered weights."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "epoch", "position")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_text.similar_groups(read_table(spark, folder, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    target = fresh_path(spark, "archives")
    archives.write_pages(read_table(spark, folder, "pages"), target)
    return archives.read_pages(spark, target)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return site_text.extract_text(read_table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether they decode to its exact text.

    ``model_path`` is a SentencePiece model file readable where the session
    runs; by default ``piece_bpe_32k.model`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, folder, "documents")
    return pieces.encode_documents(docs, pieces.model_bytes(model_path), ["doc_id"], verify=True)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return pii.find_personal_data(docs, pii.train(docs))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 10) == 0
    scored = likelihood.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of every source differs from the other sources of its language."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))
