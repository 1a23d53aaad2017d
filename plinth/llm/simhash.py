"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

Sorted fingerprints are a binary trie: a node is a range that shares its leading bits.
Joining the trie with itself visits pairs of nodes together, adds up the bits in which
they differ, and leaves a pair when more bits differ than may.

Read from its first bit, such a join may spend all its errors early and visit many pairs.
Five errors would be needed to put one into each of five blocks of bits, so with at most
four there is a block to start from such that the first block read has none, the first two
have at most one, and so on. Fingerprints are therefore joined in five rotations with this
growing allowance, and dealt to tasks by the bits that must be equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.components import connected_components
from plinth.llm.shared import small_side, stored
from plinth.llm.textarrays import LOWER_ASCII, WHITESPACE, slices, text_buffer, word_spans

SHINGLE_WORDS = 4
SEED = 42
MOST_BITS = 4
BLOCK_BITS = 13
# Shingles hashed, and pairs of nodes visited, at once.
AT_ONCE = 1 << 17
# Fingerprints that a task gets on average, and at most before its group is split.
TASK_PRINTS = 8_000
BLOCK_PRINTS = 50_000


# ----- fingerprints ----------------------------------------------------------------

def simhash(texts: pa.Array) -> np.ndarray:
    """Per row the bits that are set in over half of the hashes of its shingles."""
    data, offsets = text_buffer(texts)
    out = np.zeros(len(offsets) - 1, np.uint64)
    if not len(data):
        return out
    starts, ends = word_spans(data, offsets)
    bounds, sizes = np.searchsorted(starts, offsets), ends - starts
    # All words, one space apart.
    at = np.cumsum(sizes + 1) - sizes - 1
    spaced = np.full(int((sizes + 1).sum()), 0x20, np.uint8)
    solid = data[~WHITESPACE[data]]
    spaced[np.arange(len(solid)) + np.repeat(np.arange(len(sizes)), sizes)] = LOWER_ASCII[solid]
    spaced = spaced.tobytes()

    words = np.diff(bounds)
    counts = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
    sums = np.zeros((len(out), 64), np.int64)
    shingle_ends = np.cumsum(counts)
    for begin in range(0, int(counts.sum()), AT_ONCE):
        nth = np.arange(begin, min(begin + AT_ONCE, int(shingle_ends[-1])))
        row = np.searchsorted(shingle_ends, nth, side="right")
        first = bounds[row] + nth - (shingle_ends - counts)[row]
        last = np.minimum(first + SHINGLE_WORDS, bounds[row + 1]) - 1
        hashes = np.fromiter((xxhash.xxh64_intdigest(spaced[a:b], SEED) for a, b in zip(
            at[first].tolist(), (at[last] + sizes[last]).tolist(), strict=True)), np.uint64, len(nth))
        opens = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        for k in range(64):
            sums[row[opens], k] += np.add.reduceat(
                (hashes >> np.uint64(k) & np.uint64(1)).astype(np.int64), opens)
    for k in range(64):
        out |= (2 * sums[:, k] > counts).astype(np.uint64) << np.uint64(k)
    return out


def fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            prints = simhash(rows.column("text"))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])


# ----- the trie join ------------------------------------------------------------------

def rotated(prints: np.ndarray, bits: int) -> np.ndarray:
    return prints if not bits else prints << np.uint64(bits) | prints >> np.uint64(64 - bits)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of linked rows; a group is named by its least row."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def join_trie(prints: np.ndarray, most: int, root: np.ndarray) -> np.ndarray:
    """Unite the groups of sorted, distinct ``prints`` at most ``most`` bits apart.

    Only pairs whose errors are spread as described above are looked for. Pairs of nodes
    that lie in one group already are left.
    """
    none = np.zeros(1, np.int64)
    waiting = [(0, none, none + len(prints), none, none + len(prints), none)]
    clear = {}
    changes = np.append(0, np.cumsum(root[1:] != root[:-1]))
    while waiting:
        depth, a, a_end, b, b_end, errors = waiting.pop()
        one_group = (root[a] == root[b]) & (changes[a] == changes[a_end - 1]) & (
            changes[b] == changes[b_end - 1])
        a, a_end, b, b_end, errors = (x[~one_group] for x in (a, a_end, b, b_end, errors))
        few = (a_end - a) * (b_end - b) <= 16
        if depth == 64:
            few[:] = True
        if few.any():
            width = (b_end - b)[few]
            cells = (a_end - a)[few] * width
            pair = np.repeat(np.arange(len(cells)), cells)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(cells) - cells, cells)
            i, j = a[few][pair] + nth // width[pair], b[few][pair] + nth % width[pair]
            near = np.bitwise_count(prints[i] ^ prints[j]) <= most
            root = merge(root, i[near], j[near])
            changes = np.append(0, np.cumsum(root[1:] != root[:-1]))
            a, a_end, b, b_end, errors = (x[~few] for x in (a, a_end, b, b_end, errors))
        if not len(a):
            continue
        if depth not in clear:
            unset = prints >> np.uint64(63 - depth) & np.uint64(1) == 0
            clear[depth] = np.append(0, np.cumsum(unset))
        a_cut = a + clear[depth][a_end] - clear[depth][a]
        b_cut = b + clear[depth][b_end] - clear[depth][b]
        allowed = min(most, MOST_BITS * (depth // BLOCK_BITS + 1) // (MOST_BITS + 1))
        other = a != b  # a node paired with itself has its mixed pair once
        children = [(a, a_cut, b, b_cut, errors), (a_cut, a_end, b_cut, b_end, errors),
                    (a, a_cut, b_cut, b_end, errors + 1),
                    tuple(x[other] for x in (a_cut, a_end, b, b_cut, errors + 1))]
        a, a_end, b, b_end, errors = (np.concatenate(c) for c in zip(*children, strict=True))
        keep = (a < a_end) & (b < b_end) & (errors <= allowed)
        level = [x[keep] for x in (a, a_end, b, b_end, errors)]
        for start in range(0, len(level[0]), AT_ONCE):
            waiting.append((depth + 1, *(x[start:start + AT_ONCE] for x in level)))
    return root


def link_task(table: pa.Table) -> pa.Table:
    """Links (a, b) between first documents that connect what near fingerprints connect."""
    prints, docs = table["print"].to_numpy().view(np.uint64), table["first_doc"].to_numpy()
    prints = rotated(prints, BLOCK_BITS * int(table["turn"][0].as_py()))
    order = np.argsort(prints)
    prints, docs = prints[order], docs[order]
    root = np.arange(len(prints))
    # Families of copies are connected by their closest pairs first, which saves the rest.
    for most in range(1, MOST_BITS + 1):
        root = join_trie(prints, most, root)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": docs[linked], "b": docs[root[linked]]})


def find_links(classes: DataFrame) -> DataFrame:
    """Links between the first documents of near fingerprints, enough to connect them all."""
    lead = min(BLOCK_BITS, max(0, math.ceil(math.log2(max(1, classes.count()) / TASK_PRINTS))))
    turns = F.explode(F.array(*[F.struct(
        F.lit(k).alias("turn"),
        F.shiftrightunsigned(F.shiftleft("print", k * BLOCK_BITS).bitwiseOR(
            F.shiftrightunsigned("print", 64 - k * BLOCK_BITS) if k else F.lit(0).cast("long")),
            64 - lead).alias("lead") if lead else F.lit(0).cast("long").alias("lead"))
        for k in range(MOST_BITS + 1)])).alias("t")
    dealt = stored(classes.select("print", "first_doc", turns).select("print", "first_doc", "t.*"), "turns")
    # A group that is too large for one task meets in all pairs of its blocks.
    sizes = dealt.groupBy("turn", "lead").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_PRINTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(F.col("block"), k).alias("low"), F.greatest(F.col("block"), k).alias("high"))))
    return dealt.join(F.broadcast(sizes), ["turn", "lead"]).withColumn("block", block).withColumn(
        "pair", pairs).groupBy("turn", "lead", "pair.low", "pair.high").applyInArrow(
        link_task, "a long, b long")


def group_near_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                            ) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per row of ``docs``.

    A fingerprint has 64 bits, written as 16 hexadecimal digits, and comes from the 4-word
    shingles of the text, repeats included, with A-Z in lower case; a shorter text is one
    shingle. Texts without words have the fingerprint zero, which is linked like any other.
    Documents are linked if their fingerprints differ in at most four bits, and
    ``component_id`` is the smallest id that links reach. A row without an id is linked with
    nothing and has no component. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = stored(rows.mapInArrow(fingerprint_rows, "doc_id long, print long"), "prints")
    classes = stored(prints.where("doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("first_doc")), "classes")
    linked = small_side(connected_components(find_links(classes)), "components")
    of_print = small_side(classes.join(linked, F.col("first_doc") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first_doc").alias("component_id")), "components")
    return prints.join(of_print, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
