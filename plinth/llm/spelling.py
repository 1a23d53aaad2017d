"""Spelling variants: words one edit apart, found by range searches over letter counts.

One inserted or deleted letter changes a word's letter counts by one in a single place;
one replaced letter raises one count and lowers another. Words are therefore points in a
space of letter counts, and the variants of a word lie in a small box around it. A k-d
tree over these points, one per word length, leaves out the parts that the box does not
reach; what is left is compared letter by letter.

The upper part of the trees is built from a sample of the words and deals all words to
tasks. Each task builds the lower part over its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.shared import stored
from plinth.llm.textarrays import LOWER_ASCII, slices, strings, text_buffer, word_spans

MIN_LETTERS = 5
MIN_COUNT = 3
# Words that shape the upper trees, and words that a task gets on average.
SAMPLE_WORDS = 200_000
TASK_WORDS = 10_000
BUCKET_WORDS = 48
# Pairs of a word and a point that are compared at once.
PAIRS_AT_ONCE = 1 << 19

# Letters with equal last five bits share a cell, and counts stop at four. Both only
# bring points closer together.
CELLS, LEVELS = 32, 4
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


# ----- words -------------------------------------------------------------------

def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The column's bytes with A-Z in lower case, its row offsets, and where the runs of
    letters (A-Z, a-z, U+00C0 to U+00FF) start and end."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return data, offsets, offsets[:0], offsets[:0]
    lead = data == 0xC3  # the first byte of exactly U+00C0 to U+00FF
    letter = ASCII_LETTER[data] | lead
    letter[1:] |= lead[:-1]
    return LOWER_ASCII[data], offsets, *word_spans(np.where(letter, data, np.uint8(0x20)), offsets)


def coded_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The runs as a column that holds each distinct one once."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    solid = data[np.cumsum(inside[:-1]) > 0]
    return strings(solid, np.concatenate([[0], np.cumsum(ends - starts)])).dictionary_encode()


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            data, _, starts, ends = letter_runs(rows.column("text"))
            if len(starts):
                coded = coded_runs(data, starts, ends)
                yield pa.RecordBatch.from_arrays(
                    [coded.dictionary.cast(pa.string()),
                     pa.array(np.bincount(coded.indices.to_numpy()))], names=["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n): the runs of letters in all texts, with A-Z in lower case."""
    return docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        count_runs, "word string, n long").where(F.length("word") >= min_letters).groupBy(
        "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


# ----- trees -------------------------------------------------------------------

def letters_of(words: pa.Array, length: int) -> np.ndarray:
    """Words of one length as a matrix of letters."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Two integers a word, in which bit t of a cell tells whether its count exceeds t."""
    n = len(letters)
    cells = np.arange(n)[:, None] * CELLS + (letters & (CELLS - 1))
    counts = np.bincount(cells.ravel(), minlength=n * CELLS).reshape(n, CELLS, 1)
    return np.packbits((counts > np.arange(LEVELS)).reshape(n, -1), axis=1).view(np.uint64)


def bit(points: np.ndarray, at: int) -> np.ndarray:
    byte = points.view(np.uint8)[:, at // 8]
    return (byte >> np.uint8(7 - at % 8)) & np.uint8(1) == 1


class Tree:
    """A k-d tree over letter counts; inner nodes ask whether one letter occurs more than
    t times, leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.leaves: list[np.ndarray] = []
        self.root = self._build(points, np.arange(len(points)), leaf_size)

    def _build(self, points: np.ndarray, rows: np.ndarray, leaf_size: float):
        if len(rows) > leaf_size:
            share = np.unpackbits(points[rows].view(np.uint8), axis=1).mean(0)
            at = int(np.abs(share - 0.5).argmin())
            if 0 < share[at] < 1:
                more = bit(points[rows], at)
                return (at, self._build(points, rows[~more], leaf_size),
                        self._build(points, rows[more], leaf_size))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def reached(self, points: np.ndarray, gain: int, loss: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per leaf the ``points`` from which ``gain`` more and ``loss`` fewer letters lead there."""
        size = len(points)
        waiting = [(self.root, np.arange(size), np.full(size, gain, np.int8),
                    np.full(size, loss, np.int8))]
        while waiting:
            node, rows, more, fewer = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            at, low, high = node
            over = bit(points[rows], at)
            up, down = over | (more > 0), ~over | (fewer > 0)
            waiting.append((high, rows[up], (more - ~over)[up], fewer[up]))
            waiting.append((low, rows[down], more[down], (fewer - over)[down]))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words of ``a`` become those of ``b`` by one replaced or inserted letter."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(1) == 1
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= length


def near_pairs(tree: Tree, points: np.ndarray, point_letters: np.ndarray, words: np.ndarray,
               word_letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, row of ``points``) one edit apart, points no shorter."""
    loss = int(word_letters.shape[1] == point_letters.shape[1])
    found = [np.zeros((2, 0), np.int64)]
    for leaf, rows in tree.reached(words, 1, loss):
        own = tree.leaves[leaf]
        step = max(1, PAIRS_AT_ONCE // max(1, len(own)))
        for start in range(0, len(rows), step):
            some = rows[start:start + step]
            apart = np.bitwise_count(words[some, 0][:, None] ^ points[own, 0])
            apart += np.bitwise_count(words[some, 1][:, None] ^ points[own, 1])
            i, j = np.nonzero(apart <= 1 + loss)
            i, j = some[i], own[j]
            yes = one_edit_apart(word_letters[i], point_letters[j])
            found.append(np.stack([i[yes], j[yes]]))
    return tuple(np.concatenate(found, axis=1))


# ----- the join ------------------------------------------------------------------

def rows_by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def upper_trees(words: DataFrame) -> dict[int, tuple[int, Tree]]:
    """Per word length the number of its first task and the tree that deals words to tasks."""
    share = max(1, -(-words.count() // SAMPLE_WORDS))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toArrow()
    sample = sample["word"].combine_chunks().cast(pa.string())
    trees, first = {}, 0
    for length, rows in rows_by_length(sample):
        tree = Tree(letter_counts(letters_of(sample.take(pa.array(rows)), length)), TASK_WORDS / share)
        trees[length] = (first, tree)
        first += len(tree.leaves)
        tree.leaves = []
    return trees


def deal(batches: Iterator[pa.RecordBatch], trees: dict[int, tuple[int, Tree]]
         ) -> Iterator[pa.RecordBatch]:
    """Send each word to its own task as a point, and as a question to all tasks in reach."""
    for batch in batches:
        words = batch.column("word").cast(pa.string())
        for length, rows in rows_by_length(words):
            points = letter_counts(letters_of(words.take(pa.array(rows)), length))
            for asked, (target, gain, loss) in enumerate(
                    [(length, 0, 0), (length, 1, 1), (length + 1, 1, 0)]):
                # Lengths that the sample missed have one task of their own.
                first, tree = trees.get(target, (-target, None))
                reached = tree.reached(points, gain, loss) if tree else [(0, np.arange(len(rows)))]
                for leaf, some in reached:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), first + leaf)),
                         pa.array(np.full(len(some), asked > 0)),
                         *[batch.column(c).take(pa.array(rows[some])) for c in ("word", "n")]],
                        names=["task", "asks", "word", "n"])


def best_of(near: np.ndarray, other: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per distinct ``near`` its number of pairs and the ``other`` of lowest rank."""
    order = np.lexsort((rank[other], near))
    word, first, count = np.unique(near[order], return_index=True, return_counts=True)
    return word, count, other[order][first]


def search_task(table: pa.Table) -> pa.Table:
    """Near words among a task's points: their number and the most frequent one."""
    asks = table["asks"].to_numpy()
    words, n = table["word"].combine_chunks().cast(pa.string()), table["n"].to_numpy()
    rank = np.empty(len(n), np.int64)
    by_word = np.argsort(np.array(words.to_pylist(), object), kind="stable")
    rank[by_word[np.argsort(-n[by_word], kind="stable")]] = np.arange(len(n))
    groups = dict(rows_by_length(words))
    length = max(groups)
    own, out = groups[length], []
    point_rows = own[~asks[own]]
    if len(point_rows):
        letters = letters_of(words.take(pa.array(point_rows)), length)
        points = letter_counts(letters)
        tree = Tree(points, BUCKET_WORDS)
        for size, rows in groups.items():
            rows = rows[asks[rows]]
            if len(rows):
                asking = letters_of(words.take(pa.array(rows)), size)
                i, j = near_pairs(tree, points, letters, letter_counts(asking), asking)
                out.append(best_of(rows[i], point_rows[j], rank))
                if size < length:
                    out.append(best_of(point_rows[j], rows[i], rank))
    word, count, best = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (
        zip(*out, strict=True) if out else ([], [], [])))
    return pa.table({"word": words.take(pa.array(word)), "n_near": count,
                     "form": words.take(pa.array(best)), "form_n": n[best]})


def follow(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the end of the chain word, form, form of the form, and so on.

    Each pass doubles the steps taken. Counts double along a chain, so it is short.
    """
    table = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while table.where("moved").limit(1).count():
        onward = table.select(F.col("word").alias("root"), F.col("root").alias("next"))
        table = stored(table.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "roots")
    return table.select("word", "root")


def group_spellings(words: DataFrame) -> DataFrame:
    """Rows (word, n, n_near, form, form_n, root), one per row of ``words`` (word, n).

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter.
    ``form`` is the most frequent of them (of equal ones the first in code-point order) if
    it is at least twice as frequent as the word, else null; ``root`` is where following
    forms ends. Words must be distinct, not null, and made of letters up to U+00FF. Without
    words the result is empty.
    """
    words = stored(words.select("word", "n"), "words")
    trees = upper_trees(words)
    near = words.mapInArrow(lambda batches: deal(batches, trees),
                            "task long, asks boolean, word string, n long").groupBy(
        "task").applyInArrow(search_task, "word string, n_near long, form string, form_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(
        F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    is_form = -F.col("best.order") >= 2 * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
