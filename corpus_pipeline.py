"""From a table of documents to a training set of piece ids.

Documents of poor quality go, one of each group of near copies stays, personal
data is masked, sources are brought to tempered weights, and what is left is
encoded.  Each stage is a function of the session, the documents its
predecessor left and the folder of stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import jobs, mixing, pieces, pii, quality, similar_text
from tickframe.llm.storage import stored
from tickframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the rules learned from the labels reject."""
    scored = quality.score_quality(docs, jobs.quality_rules(spark, sf_dir, docs), name="_score")
    return scored.where(F.col("_score") >= jobs.GOOD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return similar_text.without_similar(docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a tag in place of emails, addresses, card and phone numbers."""
    masked = pii.redact(docs, pii.train(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to one and a half passes."""
    mixed = mixing.mix_sources(docs, max_repeats=1.5, epoch_col="_epoch", position_col="_position")
    return mixed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with its id, language and source."""
    return pieces.encode_documents(docs, pieces.model_bytes(), ["doc_id", "lang", "source"])


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
