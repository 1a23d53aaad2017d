"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its byte n-grams (one to three bytes, folded to lower
case, hashed into a fixed number of features) at unit length. A language is a few
centroids, found by clustering its training vectors by cosine. A text takes the language
of the centroid with the highest cosine, and is rejected if even that one is far off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.textarrays import LOWER_ASCII, WHITESPACE, slices, text_buffer

FEATURES = 1 << 13
# Rows whose dense feature counts are held at once.
ROWS_AT_ONCE = 500
UNKNOWN = "und"
LETTER = r"\p{L}"
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, accepted boolean"
# What non-letters become: one byte for all white space, digits and ASCII signs.
FOLD = LOWER_ASCII.copy()
FOLD[WHITESPACE] = 0x20
FOLD[[b for b in range(0x21, 0x7F) if not chr(b).isalpha()]] = 0x20


@dataclass
class CentroidModel:
    weights: np.ndarray     # per feature: inverse document frequency
    centroids: np.ndarray   # one row per centroid, unit length
    languages: list[str]    # the centroids' languages
    min_cosine: float       # below this, a text is far from every language


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Feature counts, one row per text."""
    data, offsets = text_buffer(texts)
    data = FOLD[data].astype(np.uint32)
    second, third = np.roll(data, -1), np.roll(data, -2)
    pairs = (data * 256 + second) * np.uint32(2654435761) >> np.uint32(19)
    triples = ((data * 256 + second) * 256 + third) * np.uint32(2246822519) >> np.uint32(19)
    # A run of folded bytes counts as one, so tables and lists weigh no more than prose.
    solid = (data != 0x20) | (second != 0x20)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a > 2:
            keep = solid[a:b - 2]
            out[i] = np.bincount(pairs[a:b - 2][keep], minlength=FEATURES)
            out[i] += np.bincount(triples[a:b - 2][keep], minlength=FEATURES)
        elif b > a:
            out[i] = np.bincount(data[a:b], minlength=FEATURES)
    return out


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return unit(np.log1p(counts) * weights)


def cluster(points: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Spherical k-means from points chosen to lie far from each other."""
    chosen = [0]
    nearest = points @ points[0]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    centroids = points[chosen]
    for _ in range(rounds):
        owner = (points @ centroids.T).argmax(1)
        centroids = np.stack([points[owner == j].mean(0) if (owner == j).any() else centroids[j]
                              for j in range(len(centroids))])
        centroids = unit(centroids)
    return centroids


def fit_language_model(labelled: DataFrame, per_language: int = 500, centroids: int = 4,
                       margin: float = 0.6, text_col: str = "text",
                       lang_col: str = "lang") -> CentroidModel:
    """Fit on about ``per_language`` distinct labelled texts of each language.

    That sample bounds what reaches the driver. It is drawn by a hash of the text, so it
    depends on neither the table's layout nor its copies. Null texts, texts without a
    letter and null labels are not used. Texts are rejected whose best cosine is below
    ``margin`` times what 99% of the training texts reach. Without any labelled text, as
    in an empty table, the model has no languages.
    """
    nothing = CentroidModel(np.zeros(FEATURES, np.float32), np.zeros((1, FEATURES), np.float32), [], 0.0)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    # Copies count once, as in the sample.
    sizes = {r.lang: r["count"] for r in rows.select("lang", F.xxhash64("text").alias("hash"))
             .distinct().groupBy("lang").count().collect()}
    if not sizes:
        return nothing
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, per_language / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(chance < share[F.col("lang")]).distinct()
    table = sample.toPandas().sort_values(["lang", "text"])
    if table.empty:
        return nothing
    counts = count_ngrams(pa.array(table["text"].tolist(), pa.large_string()))
    seen_in = (counts > 0).sum(0)
    weights = (np.log((1 + len(counts)) / (1 + seen_in)) + 1).astype(np.float32)
    points = vectors(counts, weights)
    langs = table["lang"].to_numpy()
    names, found = [], []
    for lang in sorted(set(langs)):
        own = cluster(points[langs == lang], centroids)
        found.append(own)
        names += [lang] * len(own)
    nearest = (points @ np.concatenate(found).T).max(1)
    return CentroidModel(weights, np.concatenate(found), names,
                         float(margin * np.quantile(nearest, 0.01)))


def identify_language(docs: DataFrame, model: CentroidModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Rows (doc_id, lang_pred, score, accepted), one per row of ``docs``.

    ``lang_pred`` is the nearest language, or ``und`` for a text that is null or has no
    letter, and for every text if the model has no languages. ``score`` is the cosine to
    its centroid; of equally near centroids the first by language counts. ``accepted`` is
    false for ``und`` and for texts beyond the rejection distance. Only the text decides,
    so repeated rows have equal results; an empty table gives no rows.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for rows in slices(batch.slice(at, ROWS_AT_ONCE), "text"):
                    cosines = vectors(count_ngrams(rows.column("text")),
                                      model.weights) @ model.centroids.T
                    known = rows.column("known").to_numpy(zero_copy_only=False)
                    score = np.where(known, cosines.max(1).clip(0, 1), 0).astype(np.float64)
                    best = np.where(known, cosines.argmax(1), len(model.languages))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id"), pa.array(names[best], pa.string()), pa.array(score),
                         pa.array(known & (score >= model.min_cosine))],
                        names=["doc_id", "lang_pred", "score", "accepted"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       (text.rlike(LETTER) & F.lit(bool(model.languages))).alias("known"))
    return rows.mapInArrow(predict, PREDICTION_SCHEMA)
