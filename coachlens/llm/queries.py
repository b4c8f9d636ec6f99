"""The corpus operators applied to the ``documents`` and ``pages`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.llm import (
    bpe, exact_dedup, html_text, language, lexical_search, mixing, near_dedup, packing, repeats, secret_scan, warc_zip)
from coachlens.llm.shared import table, text_bytes


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list what the archives hold.

    Shows which pages repeat another's payload and so need no storage.
    """
    pages = table(spark, folder, "pages")
    found = warc_zip.read_archives(warc_zip.write_archives(pages), payloads=False)
    page = F.regexp_extract("record_id", r"<urn:page:(-?\d+)>", 1).cast("long")
    other = F.regexp_extract("refers_to", r"<urn:page:(-?\d+)>", 1).cast("long")
    return found.select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        other.alias("refers_to"), "url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of them stays out of learning to measure accuracy."""
    docs = table(spark, folder, "documents")
    profiles = language.language_profiles(docs.where(~language.held_out()))
    return language.identify_language(docs, profiles).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays; the newest (largest id) does."""
    return exact_dedup.exact_duplicates(
        table(spark, folder, "documents"), carry=[F.sha2(text_bytes("text"), 256).alias("text_sha256")])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = [rule.kind for rule in secret_scan.BASE_RULES]
    found = secret_scan.scan_secrets(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *map(number, base),
        F.sha2(joined(F.filter("spans", lambda s: s.kind.isin(base))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests that prove the round trip."""
    return bpe.encode_documents(table(spark, folder, "documents"), with_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    texts = html_text.extract_text(pages, keep=["url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share most of their five-word shingles; the oldest of a group is kept."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("kept")


def document_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where the pieces of every tokenised document lie in training sequences."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, to find where the corpus already holds it."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
