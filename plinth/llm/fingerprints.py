"""Fingerprints that follow edit distance: Order MinHash over the words of a text.

The k-mers are runs of three words, each numbered by how often it has occurred before, so
repeats count. Their hashes fall into 64 cells. Each cell keeps its two smallest k-mers,
puts them back into text order and hashes the pair. Two texts agree in a cell only if the
same k-mers stand there in the same order, so moved text lowers the likeness too.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.exprs import let, positions, words

WORDS_PER_KMER = 3
CELLS = 64
KEPT_PER_CELL = 2
# A packed k-mer: 39 bits of hash, the first 6 of which are its cell, and 24 of position.
PLACE_BITS = 24
CELL_SHIFT = 57
ENTRY_BITS = 32
DOCS_PER_RANGE = 1000


def signature(text: Column) -> Column:
    """The text's non-empty cells as an array of longs (cell, hash of its k-mers).

    Without words it is empty; a text of fewer than three words is one k-mer.
    """
    def hash_of(packed: Column) -> Column:
        return F.shiftrightunsigned(packed, PLACE_BITS)

    def cell_of(packed: Column) -> Column:
        return F.shiftrightunsigned(packed, CELL_SHIFT)

    def pack(hashed: Column, place: Column) -> Column:
        # Drops the sign, so that numeric order is the order of the hashes.
        return F.shiftleft(F.shiftrightunsigned(hashed, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(
            place)

    def kmers(w: Column) -> Column:
        # Positions beyond 2^24 words are made coarser, not cut.
        stride = F.shiftright(F.size(w), PLACE_BITS) + 1
        count = F.when(F.size(w) > 0, F.greatest(F.size(w) - WORDS_PER_KMER + 1, F.lit(1)))
        return F.transform(positions(F.coalesce(count, F.lit(0))), lambda i: pack(
            F.xxhash64(*[F.get(w, i + k) for k in range(WORDS_PER_KMER)]),
            F.floor(i / stride).cast("long")))

    def is_first(items: Column, x: Column, i: Column) -> Column:
        return (i == 0) | (hash_of(F.get(items, i - 1)) != hash_of(x))

    def numbered(ordered: Column) -> Column:
        """First occurrences as they are; each later one hashed with its number."""
        again = F.filter(ordered, lambda x, i: ~is_first(ordered, x, i))

        def later(repeats: Column) -> Column:
            starts = F.filter(positions(F.size(repeats)),
                              lambda i: is_first(repeats, F.get(repeats, i), i))
            return let(starts, lambda s: F.flatten(F.transform(s, lambda a, r: F.transform(
                F.sequence(a, F.coalesce(F.get(s, r + 1), F.size(repeats)) - 1),
                lambda i: pack(F.xxhash64(hash_of(F.get(repeats, i)), i - a),
                               F.get(repeats, i).bitwiseAND((1 << PLACE_BITS) - 1))))))

        return let(again, lambda repeats: F.when(F.size(repeats) == 0, ordered).otherwise(
            F.sort_array(F.concat(F.filter(ordered, lambda x, i: is_first(ordered, x, i)),
                                  later(repeats)))))

    def smallest(items: Column) -> Column:
        return F.filter(items, lambda x, i: (i < KEPT_PER_CELL) | (
            cell_of(F.get(items, i - KEPT_PER_CELL)) != cell_of(x)))

    def place_of(packed: Column) -> Column:
        return packed.bitwiseAND((1 << PLACE_BITS) - 1)

    def entries(kept: Column) -> Column:
        firsts = F.filter(positions(F.size(kept)), lambda i: (i == 0) | (
            cell_of(F.get(kept, i - 1)) != cell_of(F.get(kept, i))))

        def entry(i: Column) -> Column:
            x, y = F.get(kept, i), F.get(kept, i + 1)
            pair = F.when(cell_of(y) == cell_of(x), F.when(
                place_of(x) <= place_of(y), F.xxhash64(hash_of(x), hash_of(y))).otherwise(
                F.xxhash64(hash_of(y), hash_of(x)))).otherwise(F.xxhash64(hash_of(x)))
            return F.shiftleft(cell_of(x), ENTRY_BITS).bitwiseOR(
                F.shiftrightunsigned(pair, 64 - ENTRY_BITS))

        return F.transform(firsts, entry)

    return let(words(text), lambda w: let(F.sort_array(kmers(w)), lambda s: let(
        numbered(s), lambda n: let(smallest(n), entries))))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1 for two signatures: the share of cells that agree, as a likeness of single
    k-mers (two must agree in a cell). Two empty signatures are alike."""
    cells = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, ENTRY_BITS)),
                                 F.transform(b, lambda x: F.shiftright(x, ENTRY_BITS))))
    return F.when(cells == 0, 1.0).otherwise(
        F.sqrt(F.size(F.array_intersect(a, b)) / cells)).cast("double")


def as_text(entries: Column) -> Column:
    """A signature as hexadecimal text, ten digits per cell."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row's next
    is the first.

    Rows are dealt into ranges of the key. The first row of each range is also sent to the
    range before it, so every row meets its successor with one shuffle and no global sort.
    """
    spark = rows.sparkSession
    keys = rows.select(F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("k"))
    count = keys.count()
    shares = [i * DOCS_PER_RANGE / max(count, 1) for i in range(1, min(
        100_000, -(-count // DOCS_PER_RANGE)))]
    inner = sorted(set(map(float, keys.select(F.percentile_approx("k", shares, 100_000)).first()[0]
                           if shares else [])))
    ranges = Bucketizer(splits=[-float("inf"), *(inner or [0.0]), float("inf")], inputCol="_k",
                        outputCol="_range")

    def ranged(df: DataFrame, name: str) -> DataFrame:
        return ranges.transform(df.withColumn("_k", F.col(name).cast("double")))

    # At most one row per range.
    firsts = [(int(r._range), r.k) for r in ranged(keys, "k").groupBy("_range").agg(
        F.min("k").alias("k")).orderBy("_range").collect()]
    guests = spark.createDataFrame(
        [(k, [firsts[i - 1][0]]) for i, (_, k) in enumerate(firsts)],
        "first long, before array<int>")
    own = ranged(rows.withColumn("_key", F.coalesce(F.col(key), F.lit(-(1 << 63)))), "_key")
    dealt = own.join(F.broadcast(guests), F.col("_key") == F.col("first"), "left").select(
        *rows.columns, "_key", F.explode(F.concat(
            F.array(F.struct(F.col("_range").cast("int").alias("range"), F.lit(0).alias("guest"))),
            F.transform(F.coalesce("before", F.array().cast("array<int>")), lambda r: F.struct(
                r.alias("range"), F.lit(1).alias("guest"))))).alias("_at"))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", "_key")
    return dealt.select(*rows.columns, "_at", *[
        F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(
        "_at.guest = 0").drop("_at")


def fingerprint_with_edits(docs: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited one, whose second half is the start of the next
    document's text, and compare both with the original.

    The edit replaces the last floor(n / 2) of n code points by the first as many of the
    next document (or all it has). A null text is empty. ``id_col`` must tell the documents
    apart; a null id sorts first.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = rows.withColumn("signature", signature(F.col("text")))
    paired = with_next(signed, "doc_id", ["text", "signature"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.select(
        "doc_id", n.cast("long").alias("n_chars"), "signature", "next_signature",
        F.concat(F.substring("text", F.lit(1), n - half),
                 F.substring("next_text", F.lit(1), half)).alias("edited"))
    both = edited.withColumn("edited_signature", signature(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))
