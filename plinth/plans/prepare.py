"""Training preparation, fitted once and applied to any raw table.

``fit_preparation`` turns raw labelled sales into a numeric design frame and keeps
everything it learned (modes, group means, level encodings, one-hot levels and
feature means) as a :class:`Preparation`. ``Preparation.transform`` applies that
state to new rows (the listings, or a held-out part) without refitting, and
``Preparation.refit_transform`` reproduces the variant where the scoring table
recomputes its own statistics but keeps the training feature set.

The design frame is wide: the key, the label when present, one double column per
numeric or mean-encoded feature, and one level-index column per one-hot column.
From it come the long form (key, feature, value), sparse index/value arrays for
the linear algebra, and ``pyspark.ml`` vectors for the forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.clean import (
    cast_numeric, drop_unlabeled, fill_constant, normalize_missing, select_features,
)
from plinth.operators.encode import choose_encodings, encoding_gate, encoding_table, level_stats
from plinth.operators.impute import (
    CascadeState, apply_cascade, column_means, column_modes, fill_values, fit_cascade,
)
from plinth.plans.joins import Lookup, lookup_join
from plinth.session import materialize
from plinth.spec import DEFAULT_SPEC, SaleSpec

IDX_SUFFIX = "__idx"


def clean(raw: DataFrame, spec: SaleSpec = DEFAULT_SPEC) -> DataFrame:
    """normalize_missing then cast_numeric, keyed by whatever key the table has."""
    numeric_text = [c for c in spec.numeric_text if c in raw.columns]
    return cast_numeric(normalize_missing(raw, exclude=spec.untouched), numeric_text)


def fill_clean(cleaned: DataFrame, modes: dict, cascade: CascadeState,
               spec: SaleSpec = DEFAULT_SPEC) -> DataFrame:
    """Mode fills, then the three-step area cascade, with the given statistics."""
    filled = fill_values(cleaned, {c: v for c, v in modes.items() if c in cleaned.columns})
    return apply_cascade(filled, spec.group_fill_key, spec.group_fill_value, cascade)


def fit_fills(cleaned: DataFrame, spec: SaleSpec = DEFAULT_SPEC) -> tuple[dict, CascadeState]:
    """Learn modes and the cascade over every row, labelled or not, repeats included."""
    modes = column_modes(cleaned, list(spec.mode_filled))
    cascade = fit_cascade(fill_values(cleaned, modes), spec.group_fill_key,
                          spec.group_fill_value, key_mode=modes.get(spec.group_fill_key))
    return modes, cascade


def labelled(filled: DataFrame, spec: SaleSpec = DEFAULT_SPEC) -> DataFrame:
    """impute_constant (missing price is 0) then drop_unlabeled."""
    return drop_unlabeled(fill_constant(filled, {spec.label: 0.0}), spec.label)


@dataclass
class Preparation:
    """Everything learned from the training rows."""

    spec: SaleSpec
    modes: dict
    cascade: CascadeState
    pairs: list                      # (category_column, numeric_column) mean-encoded
    encodings: Lookup                # encoding_table rows for ``pairs``
    onehot_columns: list
    indexer: StringIndexerModel | None
    onehot_levels: dict              # column -> sorted levels
    feature_means: dict              # dense feature -> mean over the kept rows
    gate: DataFrame | None = None
    levels: DataFrame | None = None
    dense_features: list = field(default_factory=list)

    # ----- feature layout -------------------------------------------------
    @property
    def encoded_columns(self) -> list:
        return [c for c, _ in self.pairs]

    @property
    def onehot_features(self) -> list:
        return [f"{c}_{lv}" for c in self.onehot_columns for lv in self.onehot_levels[c]]

    @property
    def feature_names(self) -> list:
        return list(self.dense_features) + self.onehot_features

    def onehot_offsets(self) -> dict:
        off, out = len(self.dense_features), {}
        for c in self.onehot_columns:
            out[c] = off
            off += len(self.onehot_levels[c])
        return out

    # ----- application ------------------------------------------------------
    def _encode(self, selected: DataFrame, encodings: Lookup, key: str, label: str | None,
                means: dict) -> DataFrame:
        """Replace encoded columns by their level means, index one-hot columns, fill."""
        df = selected
        for c, _ in self.pairs:
            table = encodings.df.where(F.col("category_column") == c).select(
                F.col("level").alias(c), F.col("encoded_value").alias(f"_enc_{c}"))
            df = lookup_join(df, Lookup(table, materialized=True,
                                        rows=encodings.rows), on=c, how="left")
        if self.indexer is not None:
            df = self.indexer.transform(df)
        cols = [F.col(key)]
        if label:
            cols.append(F.col(label).cast("double").alias(label))
        for f in self.dense_features:
            src = F.col(f"_enc_{f}") if f in self.encoded_columns else F.col(f).cast("double")
            m = means.get(f)
            cols.append((F.coalesce(src, F.lit(m).cast("double")) if m is not None else src).alias(f))
        for c in self.onehot_columns:
            n = len(self.onehot_levels[c])
            idx = F.col(c + IDX_SUFFIX)
            cols.append(F.when(idx < n, idx.cast("int")).alias(c + IDX_SUFFIX))
        return df.select(*cols)

    def transform(self, raw: DataFrame, key: str | None = None, with_label: bool = False) -> DataFrame:
        """Prepare raw rows with the training state only; no row is dropped."""
        spec = self.spec if key in (None, self.spec.key) else self.spec.for_listings()
        key = key or self.spec.key
        label = spec.label if with_label and spec.label in raw.columns else None
        cleaned = clean(raw, spec)
        filled = fill_clean(cleaned, self.modes, self.cascade, spec)
        selected = select_features(filled, key, label, spec.categorical, spec.numeric)
        return self._encode(selected, self.encodings, key, label, self.feature_means)

    def refit_transform(self, raw: DataFrame, key: str) -> DataFrame:
        """Prepare a scoring table with its own fill values and level means.

        Which columns are mean-encoded, and the one-hot feature set, stay those of
        training; an unseen one-hot level still sets no feature.
        """
        spec = self.spec.for_listings() if key != self.spec.key else self.spec
        cleaned = clean(raw, spec)
        modes, cascade = fit_fills(cleaned, spec)
        filled = fill_clean(cleaned, modes, cascade, spec)
        selected = materialize(select_features(filled, key, None, spec.categorical, spec.numeric))
        if self.pairs:
            levels = level_stats(selected, self.encoded_columns, sorted({x for _, x in self.pairs}))
            encodings = Lookup(encoding_table(levels, self.pairs))
        else:
            encodings = self.encodings
        means = column_means(selected, [c for c in self.spec.numeric])
        means.update(_encoded_means(encodings.df, self.encoded_columns))
        return self._encode(selected, encodings, key, None, means)


def _encoded_means(encodings: DataFrame, columns: Sequence[str]) -> dict:
    """Row-weighted mean of each encoded column over rows with a known level."""
    if not columns:
        return {}
    rows = encodings.groupBy("category_column").agg(
        (F.sum(F.col("encoded_value") * F.col("n_rows")) / F.sum("n_rows")).alias("m")).collect()
    found = {r["category_column"]: r["m"] for r in rows}
    return {c: found.get(c) for c in columns}


def fit_preparation(raw: DataFrame, spec: SaleSpec = DEFAULT_SPEC,
                    skip_after_match: bool = False) -> tuple[Preparation, DataFrame]:
    """Fit the preparation on raw labelled rows; return it and the training design frame."""
    cleaned = clean(raw, spec)
    modes, cascade = fit_fills(cleaned, spec)
    filled = fill_clean(cleaned, modes, cascade, spec)
    kept = select_features(labelled(filled, spec), spec.key, spec.label,
                           spec.categorical, spec.numeric)
    kept = materialize(kept)
    cats, nums = list(spec.categorical), list(spec.numeric)
    levels = materialize(level_stats(kept, cats, nums))
    gate = materialize(encoding_gate(kept, levels, cats, nums))
    pairs = choose_encodings(gate.collect(), cats, nums, skip_after_match=skip_after_match)
    encodings = Lookup(encoding_table(levels, pairs))
    encoded = [c for c, _ in pairs]
    onehot = [c for c in cats if c not in encoded]
    indexer, onehot_levels = None, {}
    if onehot:
        indexer = StringIndexer(
            inputCols=onehot, outputCols=[c + IDX_SUFFIX for c in onehot],
            stringOrderType="alphabetAsc", handleInvalid="keep").fit(kept)
        for c, labels in zip(onehot, indexer.labelsArray):
            onehot_levels[c] = list(labels)
    dense = [c for c in cats if c in encoded] + nums
    means = column_means(kept, nums)
    means.update(_encoded_means(encodings.df, encoded))
    prep = Preparation(spec=spec, modes=modes, cascade=cascade, pairs=pairs, encodings=encodings,
                       onehot_columns=onehot, indexer=indexer, onehot_levels=onehot_levels,
                       feature_means=means, gate=gate, levels=levels, dense_features=dense)
    design = prep._encode(kept, encodings, spec.key, spec.label, means)
    return prep, design


# ----- views of a design frame ------------------------------------------------

def long_form(prep: Preparation, design: DataFrame, key: str, label: str | None = None,
              fill: bool = True) -> DataFrame:
    """(key, [label], feature, value): dense features always, one-hot only where 1."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
               for f in prep.dense_features]
    for c in prep.onehot_columns:
        levels = prep.onehot_levels[c]
        names = F.array(*[F.lit(f"{c}_{lv}") for lv in levels]) if levels else None
        idx = F.col(c + IDX_SUFFIX)
        if names is not None:
            entries.append(F.when(idx.isNotNull(), F.struct(
                F.element_at(names, idx + 1).alias("feature"), F.lit(1.0).alias("value"))))
    keep = [key] + ([label] if label else [])
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return design.select(*keep, F.explode(arr).alias("e")).select(
        *keep, F.col("e.feature").alias("feature"), F.col("e.value").alias("value"))


def sparse_form(prep: Preparation, design: DataFrame, key: str, label: str | None = None
                ) -> DataFrame:
    """(key, [label], fidx array<int>, fval array<double>), indices ascending."""
    entries = [F.struct(F.lit(i).alias("i"), F.col(f).cast("double").alias("v"))
               for i, f in enumerate(prep.dense_features)]
    offsets = prep.onehot_offsets()
    for c in prep.onehot_columns:
        idx = F.col(c + IDX_SUFFIX)
        entries.append(F.when(idx.isNotNull(), F.struct(
            (idx + F.lit(offsets[c])).cast("int").alias("i"), F.lit(1.0).alias("v"))))
    keep = [key] + ([label] if label else [])
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return design.select(*keep, arr.alias("_e")).select(
        *keep, F.transform("_e", lambda e: e["i"]).alias("fidx"),
        F.transform("_e", lambda e: e["v"]).alias("fval"))


def ml_vectors(prep: Preparation, design: DataFrame, out: str = "features") -> DataFrame:
    """Append a (sparse) ``pyspark.ml`` vector of all features, in feature order."""
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    inputs = list(prep.dense_features)
    df = design
    if prep.onehot_columns:
        # Unknown or null levels carry no index; they take the extra last slot,
        # which the encoder drops, so they set no feature. The encoder is fitted
        # on one row holding that slot, so its width is the fitted level count.
        sizes = {c: len(prep.onehot_levels[c]) for c in prep.onehot_columns}
        ins = [c + "__oh_in" for c in prep.onehot_columns]
        outs = [c + "__oh" for c in prep.onehot_columns]
        df = df.select("*", *[
            F.coalesce(F.col(c + IDX_SUFFIX), F.lit(sizes[c])).cast("double").alias(c + "__oh_in")
            for c in prep.onehot_columns])
        widths = df.sparkSession.createDataFrame(
            [tuple(float(sizes[c]) for c in prep.onehot_columns)], ins)
        enc = OneHotEncoder(inputCols=ins, outputCols=outs, dropLast=True).fit(widths)
        df = enc.transform(df)
        inputs += outs
    assembler = VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep")
    # Drop the attribute metadata: trees then split every feature, one-hot ones
    # included, by a threshold (x <= t goes left) rather than by category sets.
    assembled = assembler.transform(df)
    return assembled.withColumn(out, F.col(out).alias(out, metadata={}))
