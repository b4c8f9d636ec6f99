"""From raw documents to a tokenised training mix.

Each stage takes ``(spark, docs, folder)``, works on all rows that the stage
before it kept, and returns the documents it keeps.  ``run`` applies them in
order, with the result of each written to the shared checkpoint folder.

Documents have ``doc_id`` (unique), ``text``, ``lang`` and ``source``, of which
all but the id may be null; further columns pass through.  Every stage turns an
empty table into an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.llm.bpe import encode_documents
from coachlens.llm.exact_dedup import exact_duplicates
from coachlens.llm.language import UNKNOWN, identify_language, language_profiles
from coachlens.llm.mixing import mix_sources
from coachlens.llm.near_dedup import near_duplicates
from coachlens.llm.shared import table
from coachlens.session import shared_path


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by position, so that none clashes with an operator's, and where each name went."""
    plain = [f"column_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*plain), dict(zip(docs.columns, plain))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that have no language, and fill in ``lang`` where it is missing.

    Null texts and those without letters go.  A missing ``lang`` becomes the
    predicted one; it stays null if no row has a language to learn from.
    """
    plain, at = _apart(docs)
    text, lang = at["text"], at["lang"]
    predicted = identify_language(plain, language_profiles(docs), text_column=text, keep=plain.columns)
    readable = (F.col("lang_pred") != UNKNOWN) | F.col(text).rlike(r"\p{L}")
    filled = F.coalesce(lang, F.nullif("lang_pred", F.lit(UNKNOWN)))
    return predicted.where(readable).withColumn(lang, filled).select(plain.columns).toDF(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the newest (largest id) of each group of equal texts; null and empty texts are equal."""
    row = F.struct(*docs.columns).alias("document")
    return exact_duplicates(docs, carry=[row]).where("kept").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the oldest (smallest id) of each group of near copies; texts without words all stay."""
    plain, at = _apart(docs)
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return plain.join(kept, F.col(at["doc_id"]).eqNullSafe(F.col("kept_id")), "left_semi").toDF(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share; a document that is taken several times becomes as many rows.

    Null is a source like others.  Texts without words take no part.
    """
    plain, at = _apart(docs)
    taken = mix_sources(docs).where("repeats > 0").select(F.col("doc_id").alias("taken_id"), "repeats")
    rows = plain.join(taken, F.col(at["doc_id"]).eqNullSafe(F.col("taken_id")))
    copies = rows.select(*plain.columns, F.explode(F.sequence(F.lit(1), "repeats")).alias("taken_copy"))
    return copies.select(plain.columns).toDF(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text: ``doc_id, n_tokens, ids`` and digests of the ids and the decoded bytes; null is empty."""
    return encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs, out = table(spark, folder, "documents"), shared_path(spark, f"pipeline-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
