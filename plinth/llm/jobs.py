"""The corpus jobs: each reads the ``documents`` table of a folder and returns a digest.

A digest has one row per document or piece, so that a run can be compared with another
one or with the files it wrote. The operators behind it return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.fingerprints import fingerprint_with_edits
from plinth.llm.language import fit_language_model, identify_language
from plinth.llm.lines import remove_repeated_lines
from plinth.llm.packing import pack_documents
from plinth.llm.phrases import mine_phrases
from plinth.llm.quality import judge_quality
from plinth.llm.sentencepiece_files import encode_and_decode
from plinth.llm.sharding import assign_shards
from plinth.llm.shared import new_folder
from plinth.llm.similar import join_similar
from plinth.llm.simhash import group_near_fingerprints
from plinth.llm.token_files import read_token_files, write_token_files

# Documents whose hash has this remainder are kept from training.
FOLDS, HELD_OUT_FOLD = 4, 2


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as memory-mappable token files and describe each document in them."""
    out = new_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), 2, out)
    return read_token_files(spark, out)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return join_similar(read_documents(spark, folder))


def in_held_out_fold(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == HELD_OUT_FOLD


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out fold."""
    docs = read_documents(spark, folder)
    model = fit_language_model(docs.where(~in_held_out_fold()))
    return identify_language(docs, model).select(
        "doc_id", in_held_out_fold().alias("held_out"), "lang_pred", "score", "accepted")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    return judge_quality(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "symbol_ratio", "stop_word_ratio", "dup_line_ratio",
        "mean_word_chars")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), 1)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated passages out of all documents; the texts come back without them."""
    docs = read_documents(spark, folder)
    return remove_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")


def sentencepiece_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece model, decode them and compare."""
    return encode_and_decode(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards whose row counts differ by one at most."""
    return assign_shards(read_documents(spark, folder), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and edited versions of them."""
    return fingerprint_with_edits(read_documents(spark, folder))


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return mine_phrases(read_documents(spark, folder))


def near_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' SimHash fingerprints and their groups of near-duplicates."""
    return group_near_fingerprints(read_documents(spark, folder))
