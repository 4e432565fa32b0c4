"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.decontaminate import contaminated_documents
from wayfare.llm.line_quality import judge_by_line_frequency
from wayfare.llm.minhash import near_duplicates
from wayfare.llm.mixture import take_mixture
from wayfare.llm.token_files import token_file_digest, write_token_files
from wayfare.llm.words import stored
from wayfare.session import new_run_dir
from wayfare.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't among ``ids``, null ones included."""
    ids = stored(ids.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped-documents")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["dropped_id"]), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves or hold little but their source's boilerplate."""
    return _without(docs, judge_by_line_frequency(docs).where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of similar ones, and one row of each id."""
    kept = _without(docs, near_duplicates(docs).where(~F.col("kept")))
    again = stored(docs.groupBy(F.col("doc_id").alias("again")).count().where("count > 1").select("again"), "repeated-ids")
    if again.isEmpty():
        return kept
    repeats = F.col("doc_id").eqNullSafe(F.col("again"))
    return kept.join(again, repeats, "left_anti").unionAll(kept.join(again, repeats, "left_semi").dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that consist of benchmark passages for a twentieth or more."""
    found = contaminated_documents(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    return take_mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write all documents as token ids and describe what the files hold."""
    path = new_run_dir(spark, "corpus-tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_file_digest(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
