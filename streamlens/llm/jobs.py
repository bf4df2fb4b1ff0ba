"""Corpus jobs over the stored tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.decontaminate import contamination
from streamlens.llm.jaccard import similar_groups
from streamlens.llm.language import identify_languages
from streamlens.llm.line_dedup import dedup_lines
from streamlens.llm.main_text import extract_main_text
from streamlens.llm.mixing import mix
from streamlens.llm.passages import near_duplicate_passages
from streamlens.llm.phrases import collocations
from streamlens.llm.quality import quality_verdicts
from streamlens.llm.repeats import remove_repeated_bytes
from streamlens.llm.secret_scan import secret_spans
from streamlens.llm.urls import ALLOW, BLOCK, filter_urls
from streamlens.llm.vectors import codebook_digest, compress_vectors, with_label_error
from streamlens.sources.tables import read_table

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that two documents share nearly word by word."""
    return near_duplicate_passages(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that lie inside windows of benchmark items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules or else by its characters."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def line_chunks_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document already has."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                                 "score", "rejected")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on 3-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict per document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), language="lang")


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere."""
    left = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents balanced over sources, languages and topics."""
    return mix(read_table(spark, data_dir, "documents"), ("source", "lang", "topic"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in each document."""
    return secret_spans(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each page, without what frames it."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as eight codebook indexes, with the error this makes."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    return with_label_error(coded).select("vec_id", "code", "error", "label_error",
                                          F.lit(codebook_digest(books)).alias("codebooks_sha256"))
