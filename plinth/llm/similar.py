"""Exact join of near-duplicate texts: sets of word shingles with a high Jaccard similarity.

1. Texts with equal shingle sets form a class; only classes are compared.
2. The universe of shingles is hashed into segments, their number set by size band. Two
   similar sets differ in fewer shingles than they have segments, so some segment's
   subset must be equal in both: classes that share a subset are candidates. A set with
   too few usable segments also indexes each subset with one shingle deleted, and
   counts those segments twice.
3. Candidates that share a subset are compared by a parity bitmap, which never
   overestimates the difference. What it can't rule out is linked into families.
4. The sets of a family meet in a task, which checks links exactly.

With the similarity S = 4/5, sets of sizes a and b are similar if and only if nine times
their difference is at most a + b.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.components import connected_components
from plinth.llm.shared import small_side, stored
from plinth.llm.textarrays import mix, shingle_sets, slices

BAND_RATIO = 1.5
# Sets with fewer shingles are similar to equal ones only.
SMALLEST = 4
BAND_STARTS = [SMALLEST]
while BAND_STARTS[-1] < 1 << 31:
    BAND_STARTS.append(math.ceil(BAND_STARTS[-1] * BAND_RATIO))
SEGMENTS_PER_SHINGLE = 0.28
SUBSETS_PER_BUCKET = 500_000
MIN_BUCKETS = 64
# Sets of a family that one task compares at once.
BLOCK = 2000

CLASS_SCHEMA = "doc_id long, n_shingles long, set_hash long, bitmap binary"


def similar(difference: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 9 * difference <= a + b


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """One to two bits per shingle; a bit tells whether an odd number of them hash to it."""
    size = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    hits = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            sets = shingle_sets(rows.column("text"))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets],
                                   np.uint64).view(np.int64)),
                 pa.array([parity_bitmap(s) for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "bitmap"])


def subset_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """The keys under which a set is indexed for pairs whose larger set lies in ``band``."""
    n = len(shingles)
    segments = int(SEGMENTS_PER_SHINGLE * (BAND_STARTS[band + 1] - 1)) + 2
    hashed = mix(shingles + np.uint64(band + 1))
    segment = ((hashed >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    tokens = mix(hashed)
    sums = np.zeros(segments, np.uint64)
    np.add.at(sums, segment, tokens)
    used = np.flatnonzero(sums)
    salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
    keys = mix(sums[used] + salt[used])
    most_different = n // 4  # with the largest set that can be similar
    if len(used) > most_different:
        return keys
    sizes = np.bincount(segment, minlength=segments)
    shared = sizes[segment] > 1
    deleted = mix(sums[segment[shared]] - tokens[shared] + salt[segment[shared]])
    if (np.minimum(sizes, 2)).sum() > most_different:
        return np.concatenate([keys, deleted])
    return np.concatenate([keys, deleted, mix(np.array([band], np.uint64))])


def index_subsets(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, keys, owners): packed keys and the hashes of the sets that have them.

    Equal sets of a slice are indexed once.
    """
    for batch in batches:
        for rows in slices(batch, "text"):
            found, owners, seen = [], [], set()
            for s in shingle_sets(rows.column("text")):
                own = xxhash.xxh3_64_intdigest(s.tobytes())
                if len(s) < SMALLEST or own in seen:
                    continue
                seen.add(own)
                band = int(np.searchsorted(BAND_STARTS, len(s), side="right")) - 1
                keys = [subset_keys(s, band)]
                if 5 * len(s) >= 4 * BAND_STARTS[band + 1]:
                    keys.append(subset_keys(s, band + 1))
                found += keys
                owners.append(np.full(sum(map(len, keys)), own, np.uint64))
            if not found:
                continue
            keys, owner = np.concatenate(found), np.concatenate(owners)
            bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            keys, owner = keys[order], owner[order]
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full.astype(np.int64)),
                 pa.array([keys[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary()),
                 pa.array([owner[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary())],
                names=["bucket", "keys", "owners"])


def joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def shared_subsets(table: pa.Table) -> pa.Table:
    """Rows (shared, set_hash): the sets that have a key in common, each such list once."""
    keys, owners = joined(table["keys"]), joined(table["owners"])
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    same = keys[1:] == keys[:-1]
    keep = np.append(same, False) | np.append(False, same)
    keys, owners = keys[keep], owners[keep]
    edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)]), len(keys))
    lists = {}
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        members = np.unique(owners[a:b])
        if len(members) > 1:
            lists[xxhash.xxh3_64_intdigest(members.tobytes())] = members
    sizes = [len(m) for m in lists.values()]
    return pa.table({
        "shared": np.repeat(np.array(list(lists), np.uint64), sizes).view(np.int64),
        "set_hash": np.concatenate([np.zeros(0, np.uint64), *lists.values()]).view(np.int64)})


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of 0..count-1 that connect all that ``linked`` connects, without comparing
    pairs that are already connected."""
    waiting, pairs = np.arange(count), []
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            yes = linked(at, waiting)
            new = waiting[yes]
            pairs += [(at, int(x)) for x in new]
            reached += new.tolist()
            waiting = waiting[~yes]
    return np.array(pairs, np.int64).reshape(-1, 2)


def possible_links(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect the sets of one list that their bitmaps don't tell apart."""
    ids, sizes = table["first_doc"].to_numpy(), table["n_shingles"].to_numpy()
    words = [np.frombuffer(b, np.uint64) for b in table["bitmap"].to_pylist()]
    lengths = np.array([len(w) for w in words])
    # Bitmaps of one length are compared as a matrix; longer ones are folded to it.
    folded = {}
    for length in np.unique(lengths):
        folded[int(length)] = np.stack([
            np.bitwise_xor.reduce(w.reshape(-1, length)) if len(w) >= length
            else np.zeros(length, np.uint64) for w in words])

    def linked(at: int, others: np.ndarray) -> np.ndarray:
        out = np.zeros(len(others), bool)
        for length in np.unique(np.minimum(lengths[others], lengths[at])):
            own = np.minimum(lengths[others], lengths[at]) == length
            bits = folded[int(length)]
            apart = np.bitwise_count(bits[others[own]] ^ bits[at]).sum(1, dtype=np.int64)
            out[own] = similar(apart, sizes[others[own]], sizes[at])
        return out & similar(np.abs(sizes[others] - sizes[at]), sizes[others], sizes[at])

    pairs = spanning_links(len(ids), linked)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def exact_links(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect what is connected by similar pairs among these sets."""
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(len(distinct), bool)

    def linked(at: int, others: np.ndarray) -> np.ndarray:
        own[codes[starts[at]:starts[at] + sizes[at]]] = True
        close = np.flatnonzero(similar(np.abs(sizes[others] - sizes[at]), sizes[others],
                                       sizes[at]))
        out = np.zeros(len(others), bool)
        for i in close:
            x = others[i]
            common = np.count_nonzero(own[codes[starts[x]:starts[x] + sizes[x]]])
            out[i] = similar(sizes[x] + sizes[at] - 2 * common, sizes[x], sizes[at])
        own[codes[starts[at]:starts[at] + sizes[at]]] = False
        return out

    pairs = spanning_links(len(ids), linked)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            sets = [s.tobytes() for s in shingle_sets(rows.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def find_links(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the first documents of similar classes, enough to connect them all."""
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(MIN_BUCKETS, total // (2 * SUBSETS_PER_BUCKET))
    lists = rows.mapInArrow(lambda b: index_subsets(b, buckets),
                            "bucket long, keys binary, owners binary").groupBy(
        "bucket").applyInArrow(shared_subsets, "shared long, set_hash long")
    members = stored(lists.distinct(), "shared")
    possible = members.join(classes, "set_hash").groupBy("shared").applyInArrow(
        possible_links, "a long, b long")
    families = stored(connected_components(possible), "families")
    # A family of several blocks meets in every pair of them.
    blocks = families.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = families.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sets = rows.join(small_side(placed, "placed"), F.col("id") == F.col("node"))
    packed = sets.select("id", "text").mapInArrow(pack_sets, "doc_id long, shingles binary")
    tasks = placed.select(F.col("node").alias("doc_id"), "component", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))))
        .alias("task"))
    return packed.join(tasks, "doc_id").groupBy("component", "task.low", "task.high").applyInArrow(
        exact_links, "a long, b long")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per row of ``docs``.

    A set holds the distinct 5-word shingles of the text, with A-Z in lower case; a
    shorter text is one shingle. Documents whose sets have a Jaccard similarity of 0.8 or
    more are linked, and ``component_id`` is the smallest id that links reach. Texts
    without words are linked with nothing. ``id_col`` must tell the documents apart; a
    row without an id is left out of the comparison and has no component.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = stored(rows.mapInArrow(describe, CLASS_SCHEMA), "sets")
    classes = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy(
        "set_hash", "n_shingles").agg(F.min_by(F.struct("doc_id", "bitmap"), "doc_id").alias("f"))
        .select("set_hash", "n_shingles", F.col("f.doc_id").alias("first_doc"),
                F.col("f.bitmap").alias("bitmap")), "classes")
    linked = connected_components(find_links(rows.where("id is not null"), classes))
    components = small_side(linked, "components")
    of_class = small_side(classes.join(components, F.col("first_doc") == F.col("node"), "left")
                          .select("set_hash", "n_shingles",
                                  F.coalesce("component", "first_doc").alias("component_id")),
                          "class_components")
    return described.join(of_class, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
            "component_id", "doc_id")).alias("component_id"))
