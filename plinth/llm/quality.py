"""Rule-based quality filter: measures of a text against a table of thresholds.

Everything is one projection of built-in functions, so it runs inside the scan's stage
and moves no data.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.exprs import WHITESPACE, let, positions, words

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the and of to in is that it for was with on as by "
              "der die das und ist von zu den mit im nicht ein eine für auf "
              "le la les de des et du un une est pour dans que qui en "
              "el los las y del por con una se no").split()
# Bits of a packed number that hold a position; no text has more words.
POSITION_BITS = 30


class Rule(NamedTuple):
    """A text passes if its ``measure`` lies from ``low`` to ``high``."""
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_ratio", None, 0.5),
    Rule("mean_word_chars", 2, 12),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.3),
)
BASE_RULES = RULES[:2]


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a 3-word window that the list holds twice or more.

    Windows are hashed and sorted together with their positions; neighbours with equal
    hashes are then compared as text, so a hash collision changes nothing.
    """
    def key(packed: Column) -> Column:
        return F.shiftrightunsigned(packed, POSITION_BITS)

    def equal_neighbour(items: Column, value) -> Column:
        # get() gives null outside the array.
        return F.filter(items, lambda x, i: F.coalesce(
            value(F.get(items, i - 1)) == value(x), F.lit(False)) | F.coalesce(
            value(F.get(items, i + 1)) == value(x), F.lit(False)))

    def from_words(w: Column) -> Column:
        hashed = F.transform(positions(F.size(w) - 2), lambda i: F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
                                 POSITION_BITS), POSITION_BITS).bitwiseOR(i.cast("long")))
        candidates = let(F.sort_array(hashed), lambda s: equal_neighbour(s, key))
        spelled = F.transform(candidates, lambda c: let(
            c.bitwiseAND((1 << POSITION_BITS) - 1).cast("int"), lambda p: F.struct(
                F.concat_ws(" ", F.slice(w, p + 1, 3)).alias("window"), p.alias("at"))))
        repeated = let(F.sort_array(spelled), lambda s: equal_neighbour(s, lambda x: x["window"]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            repeated, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2)))))

    return let(word_list, from_words).cast("long")


def count_text(text: Column) -> Column:
    """All counts of a text as one struct, so that what uses several computes them once."""
    text = F.coalesce(text, F.lit(""))

    def counts(w: Column, lines: Column) -> Column:
        return F.struct(*[c.cast("long").alias(name) for name, c in {
            "n_words": F.size(w),
            "word_chars": F.length(F.regexp_replace(text, WHITESPACE, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(w),
            "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))),
        }.items()])

    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(
        F.regexp_replace(x, WHITESPACE, "")) > 0)
    return let(words(text), lambda w: let(lines, lambda x: counts(w, x)))


def measures(counts: Column) -> dict[str, Column]:
    """What rules may name, from a text's counts. Ratios of nothing are 0."""
    def ratio(part: str, whole: str) -> Column:
        return F.when(counts[whole] > 0, counts[part] / counts[whole]).otherwise(0.0)

    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
             "n_stop_words")
    return {name: counts[name] for name in names} | {
        "repeat_ratio": ratio("n_repeat_words", "n_words"),
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
    }


def passes(counts: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether a text with these counts keeps all ``rules``."""
    found = measures(counts)
    tests = [found[r.measure] >= r.low for r in rules if r.low is not None]
    tests += [found[r.measure] <= r.high for r in rules if r.high is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def is_good(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a text keeps the base rules and all ``rules``; a null text does not."""
    return let(count_text(text), lambda c: passes(c, (*BASE_RULES, *rules)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a good text."""
    return docs.where(is_good(F.col(text_col), rules))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                  text_col: str = "text") -> DataFrame:
    """Add all measures, ``base_failed`` (too short, or mostly repetition) and ``kept``.

    A null text has no words. Existing columns of those names are replaced.
    """
    counted = docs.withColumn("__counts", count_text(F.col(text_col)))
    counts = F.col("__counts")
    return counted.withColumns(measures(counts) | {
        "base_failed": ~passes(counts, BASE_RULES),
        "kept": passes(counts, (*BASE_RULES, *rules))}).drop("__counts")
