"""Removal of passages that repeat across or within documents.

Every run of at least ``min_words`` words that also stands earlier in the corpus is
deleted, wherever in a line it starts or ends. "Earlier" means in a document with a
smaller id, or in an earlier line or sentence of the same one; what a single sentence says
over and over stays.

Repeats are found by winnowing. Each run of exactly ``min_words`` words is filed under its
mark, the smallest hash of the shorter grams inside it; equal runs have equal marks.
Neighbouring runs with one mark form a stretch. Only stretches whose mark occurs twice can
hold a repeat. A stretch that stands earlier as a whole is a repeat; where a mark has
different stretches, as at the ends of a copied passage, their single runs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.llm.shared import passing_folder, small_side, stored
from plinth.llm.textarrays import MULTIPLIER, mix, slices, strings, text_buffer, word_spans

MIN_WORDS = 40
SLICE_BYTES = 1 << 20
SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def line_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per word a number that grows after line breaks and sentence ends."""
    breaks = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    return np.cumsum(np.append(False, (breaks[1:] != breaks[:-1]) | SENTENCE_END[data[ends[:-1] - 1]]))


@lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of words, from one running sum over the words."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        size = 1 << max(len(data), 1).bit_length()
        up, self.shift = powers(int(MULTIPLIER), size), powers(int(INVERSE), size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)])
        words = mix((sums[ends] - sums[starts]) * self.shift[starts])
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            words * up[:len(words)], dtype=np.uint64)])

    def __call__(self, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[first + count] - self.sums[first]) * self.shift[first])


class Stretches(NamedTuple):
    marks: np.ndarray    # the mark that the runs of a stretch share
    firsts: np.ndarray   # first word of its first run
    lasts: np.ndarray    # first word of its last run


def find_stretches(hashes: RunHashes, bounds: np.ndarray, min_words: int) -> Stretches:
    """File the runs of each row under their marks. Grams have 40% of ``min_words``."""
    gram = max(1, 2 * min_words // 5)
    width = min_words - gram + 1
    values = hashes(np.arange(max(0, bounds[-1] - gram + 1)), gram)
    at = np.arange(len(values))
    covered = 1
    while covered < width:
        # Of equal grams in a run, the first one is its mark.
        step = min(covered, width - covered)
        left, right = values[:-step], values[step:]
        at = np.where(right < left, at[step:], at[:-step])
        values = np.minimum(left, right)
        covered += step
    row_end = np.repeat(bounds[1:], np.diff(bounds))[:len(values)]
    runs = np.flatnonzero(np.arange(len(values)) + min_words <= row_end)
    change = np.flatnonzero(np.diff(at[runs])) + 1
    firsts = runs[np.append(0, change)] if len(runs) else runs
    lasts = runs[np.append(change, len(runs)) - 1] if len(runs) else runs
    return Stretches(values[firsts], firsts, lasts)


def lists(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """Group ``values`` by their ascending row numbers."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32()), pa.array(values))


STRETCH_SCHEMA = ("id long, version long, mark array<long>, stretch array<long>, "
                  "first array<int>, last array<int>, line array<int>")


def file_runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Per document its stretches, with a hash of all their words."""
    for batch in batches:
        for rows in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_buffer(rows.column("text"))
            starts, ends = word_spans(data, offsets) if len(data) else (offsets[:0], offsets[:0])
            if len(starts) < min_words:
                continue
            bounds = np.searchsorted(starts, offsets)
            hashes = RunHashes(data, starts, ends)
            marks, firsts, lasts = find_stretches(hashes, bounds, min_words)
            row = np.searchsorted(bounds, firsts, side="right") - 1
            whole = hashes(firsts, lasts - firsts + min_words)
            lines = line_numbers(data, starts, ends)
            columns = [marks.view(np.int64), whole.view(np.int64),
                       (firsts - bounds[row]).astype(np.int32),
                       (lasts - bounds[row]).astype(np.int32),
                       (lines[firsts] - lines[bounds[row]]).astype(np.int32)]
            out = pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("version"),
                 *[lists(c, row, rows.num_rows) for c in columns]],
                names=["id", "version", "mark", "stretch", "first", "last", "line"])
            yield out.filter(pa.array(np.isin(np.arange(rows.num_rows), row)))


def single_runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The hash of every run in the given stretches of each document."""
    for batch in batches:
        for rows in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_buffer(rows.column("text"))
            starts, ends = word_spans(data, offsets)
            hashes = RunHashes(data, starts, ends)
            own = rows.column("stretches")
            row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(own).to_numpy())
            first = own.flatten().field("first").to_numpy()
            counts = own.flatten().field("last").to_numpy() - first + 1
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            first, row = np.repeat(first, counts) + nth, np.repeat(row, counts)
            begin = np.searchsorted(starts, offsets)[row]
            run = hashes(first + begin, min_words)
            lines = line_numbers(data, starts, ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), rows.column("id").take(pa.array(row)),
                 rows.column("version").take(pa.array(row)), pa.array(first.astype(np.int32)),
                 pa.array((lines[first + begin] - lines[begin]).astype(np.int32))],
                names=["hash", "id", "version", "first", "line"])


def repeats(place: Column, original: Column) -> Column:
    """Whether ``place`` is later than ``original`` and not in the same line."""
    return (place > original) & ~((place["id"] == original["id"]) & (
        place["version"] == original["version"]) & (place["line"] == original["line"]))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Rows (id, version, spans): the first and last words of what repeats earlier text.

    Tables are deleted as soon as no later step reads them, so that disks hold one step's.
    """
    docs, spark = docs.where(F.col("id").isNotNull()), docs.sparkSession
    with passing_folder(spark, "stretches") as folder:
        whole, ends = repeated_stretches(docs, min_words, folder)
        whole, ends = stored(whole, "whole-repeats"), small_side(ends, "ends")
    with passing_folder(spark, "single-runs") as folder:
        runs = stored(docs.join(ends, ["id", "version"]).select(
            "id", "version", "text", "stretches").mapInArrow(
            lambda batches: single_runs(batches, min_words),
            "hash long, id long, version long, first int, line int"), "runs", folder).select(
            "hash", F.struct("id", "version", "first", "line").alias("place"))
        originals = small_side(runs.groupBy("hash").agg(
            F.min("place").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
            "originals", folder)
        single = runs.join(originals, "hash").where(
            repeats(F.col("place"), F.col("original"))).select(
            "place.id", "place.version", "place.first", F.col("place.first").alias("last"))
        return stored(whole.union(single).groupBy("id", "version").agg(F.collect_list(F.struct(
            "first", (F.col("last") + (min_words - 1)).alias("last"))).alias("spans")), "repeats")


def repeated_stretches(docs: DataFrame, min_words: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """(id, version, first, last) of stretches that stand earlier as a whole, and per document
    the others whose single runs may do so."""
    filed = stored(docs.mapInArrow(lambda batches: file_runs(batches, min_words),
                                   STRETCH_SCHEMA), "filed", folder)
    twice = small_side(filed.select(F.explode("mark").alias("mark")).groupBy("mark").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select("mark"), "marks", folder)
    near = stored(filed.select("id", "version", F.explode(
        F.arrays_zip("mark", "stretch", "first", "last", "line")).alias("s")).select(
        F.col("s.mark").alias("mark"), F.col("s.stretch").alias("stretch"),
        F.struct("id", "version", "s.first", "s.last", "s.line").alias("place")).join(
        twice, "mark", "left_semi"), "near", folder)
    distinct = stored(near.groupBy("stretch").agg(
        F.min("place").alias("original"), F.min("mark").alias("mark"),
        F.count(F.lit(1)).alias("n")), "distinct", folder)
    later = near.join(small_side(distinct.where("n > 1").select("stretch", "original"), "copied", folder),
                      "stretch").where(F.col("place") > F.col("original"))
    is_repeat = repeats(F.col("place"), F.col("original"))
    whole = later.where(is_repeat).select("place.id", "place.version", "place.first", "place.last")

    # Stretches that are no repeat as a whole may hold runs that are.
    varied = small_side(distinct.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("mark"), "varied", folder)
    unlike = distinct.select("mark", F.col("original").alias("place")).union(
        later.where(~is_repeat).select("mark", "place"))
    return whole, unlike.join(varied, "mark", "left_semi").select("place.*").groupBy(
        "id", "version").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("lines", T.LongType()))
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given words, and how many lines lost any.

    White space after a passage goes with it.
    """
    counts, where = np.zeros(len(texts), np.int64), np.arange(len(texts))
    changed = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False))
    parts = [texts.cast(pa.string())]
    if len(changed):
        own = pa.RecordBatch.from_arrays([a.take(pa.array(changed)) for a in (texts, spans)], ["text", "spans"])
        cut = [cut_words(rows.column("text"), rows.column("spans")) for rows in slices(own, "text", SLICE_BYTES)]
        parts += [text.cast(pa.string()) for text, _ in cut]
        counts[changed] = np.concatenate([lines for _, lines in cut])
        where[changed] = len(texts) + np.arange(len(changed))
    return pa.StructArray.from_arrays([pa.concat_arrays(parts).take(pa.array(where)), pa.array(counts)],
                                      names=["text", "lines"])


def cut_words(texts: pa.Array, spans: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts without the words of their spans, and how many lines of each lost any."""
    data, offsets = text_buffer(texts)
    starts, _ = word_spans(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(spans).to_numpy())
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, spans.flatten().field("first").to_numpy() + bounds[row], 1)
    np.add.at(depth, spans.flatten().field("last").to_numpy() + bounds[row] + 1, -1)
    gone = np.cumsum(depth[:-1]) > 0
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    breaks = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    opens_row = np.append(True, row[1:] != row[:-1])
    opens_line = opens_row | np.append(True, breaks[1:] != breaks[:-1])
    first = np.flatnonzero(gone & (opens_row | ~np.append(False, gone[:-1])))
    last = np.flatnonzero(gone & np.append(opens_row[1:] | ~gone[1:], True))
    stops = np.where(np.append(opens_row[1:], True), offsets[1:][row],
                     np.append(starts[1:], len(data)))
    cuts = np.zeros(len(data) + 1, np.int32)
    np.add.at(cuts, starts[first], 1)
    np.add.at(cuts, stops[last], -1)
    keep = np.cumsum(cuts[:-1]) == 0
    cut = strings(data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])
    line = np.cumsum(opens_line)[gone]
    return cut, np.bincount(row[gone][np.append(True, line[1:] != line[:-1])], minlength=len(texts))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with repeated runs cut out of the text, and ``n_removed_lines``, the number
    of lines cut in whole or in part.

    All rows and other columns stay; a text that was one earlier repeat becomes empty.
    Rows without an id or a text stay as they are. Rows with one id are ordered by a hash
    of their text, and rows equal in both are treated alike, so neither is a repeat of
    the other.
    """
    version = F.xxhash64(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), version.alias("version"),
                       F.col(text_col).alias("text"))
    spans = repeated_runs(rows, min_words)
    joined = docs.withColumns({"__id": F.col(id_col).cast("long"), "__version": version}).join(
        spans.select(F.col("id").alias("__id"), F.col("version").alias("__version"),
                     F.col("spans").alias("__spans")), ["__id", "__version"], "left")
    return joined.withColumn("__cut", without_spans(F.col(text_col), F.col("__spans"))).withColumns(
        {text_col: F.col("__cut.text"), "n_removed_lines": F.col("__cut.lines")}).select(
        *[c for c in docs.columns if c != "n_removed_lines"], "n_removed_lines")
