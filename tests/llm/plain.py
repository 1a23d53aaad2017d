"""Plain Python statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts with empty, odd and very repetitive ones among them.
LONG = " ".join(f"word{i % 997}x{i % 13}" for i in range(30_000))
STORY = ("The river rose in the night and the people of the valley moved to the hill. "
         "They took the bread, the lamp and the old clock with them. In the morning the water "
         "stood at the doors, and nobody could say when it would fall again. By noon the first "
         "boats came from the town on the other side.")
ODD_ROWS = [
    (1, STORY), (2, STORY), (3, STORY.replace("bread", "cheese")), (4, None), (5, ""),
    (6, " \t\n "), (7, "one"), (8, "One"), (9, "a b c d"), (10, "a b c d e"), (11, LONG),
    (12, LONG + " end"), (13, "x " * 300), (14, "Hello. " + STORY + "\nOther words here."),
    (15, "é ü 日本 語 ### $$$ | <b>\n\nsame line\nsame line\nsame line"), (17, STORY.upper()),
    (19, "1 2 3 4 5 6 7 8"), (23, "a b c a b c x y x y x y z"), (24, "<|endoftext|> don't  stop"),
]


def odd_documents(spark):
    """The odd rows with columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "s") for i, t in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, id string")


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def shingles(text: str | None) -> set:
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(text)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in sorted(texts.items())}
    having, root = {}, {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        common = Counter(j for s in own for j in having.get(s, ()))
        for j, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in own:
            having.setdefault(s, []).append(i)
    return {i: find(i) for i in sets}


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated), failed)


def by_id(df) -> pd.DataFrame:
    return df.toPandas().sort_values("doc_id").reset_index(drop=True)


def texts_of(df) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}
