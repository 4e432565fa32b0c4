"""Corpus jobs over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import html, language, line_quality, line_templates, mixture, token_files, toxicity, urls, warc
from wayfare.llm.decontaminate import contaminated_documents
from wayfare.llm.minhash import near_duplicates
from wayfare.session import new_run_dir
from wayfare.sources.tables import read_table

URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address; names are split by the words of the pages' titles."""
    pages = read_table(spark, folder, "pages")
    title = F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1)
    words = pages.select(F.explode(F.split(title, r"[^\p{L}]+")).alias("word"))
    return urls.judge_urls(pages, URL_RULES, words)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_main_text(read_table(spark, folder, "pages"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its repetition and its source's recurring lines."""
    return line_quality.judge_by_line_frequency(read_table(spark, folder, "documents")).drop("frequent_lines")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix by source weights takes every document."""
    return mixture.plan_mixture(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.remove_recurring_lines(read_table(spark, folder, "documents"))


def token_archive(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, then describe what the files hold.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_file_digest(spark, path)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page with a capture index, then read all records back through it."""
    path = new_run_dir(spark, "web-archive")
    directory = warc.write_index(warc.write_archives(read_table(spark, folder, "pages"), path), path)
    return warc.read_archives(spark, path, directory).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = labels.where(~held_out).select(F.col("doc_id").alias("labelled_id"), "toxic")
    model = toxicity.learn_toxicity(docs.join(known, F.col("doc_id") == F.col("labelled_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
