"""Preparation of a raw document table for language-model training.

The stages run one after the other; each reads what its predecessor kept. All but the
last return documents with their columns unchanged; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import tokenizer_file
from plinth.llm.language import fit_language_model, identify_language
from plinth.llm.lines import remove_repeated_lines
from plinth.llm.packing import pack_documents
from plinth.llm.quality import is_good, keep_good
from plinth.llm.shared import small_side, stored
from plinth.llm.similar import join_similar


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; a null or empty text has too few words."""
    return keep_good(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every language of the labelled ones.

    Without labelled documents no language is known, and all documents stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    rejected = small_side(identify_language(docs, model).where("not accepted").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document.

    What a cut leaves of a document must keep the quality rules again, so that no scraps
    of a near copy go on.
    """
    cut = remove_repeated_lines(docs)
    return cut.where((F.col("n_removed_lines") == 0) | is_good(F.col("text"))).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id are in no group and stay.
    """
    copies = join_similar(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(small_side(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
