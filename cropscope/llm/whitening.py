"""Whiten embeddings: centre them, turn them to their leading components and scale those to variance one.

Entries are scaled and rounded down to integers, so counts and sums are exact and equal
vectors are equal whatever the order of the data. The components come from an
eigendecomposition that every task grows over its share of the distinct vectors
(``spectrum``), and that is refined over all of them at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.llm.spectrum import EPS, Spectrum
from cropscope.llm.work import new_folder, written

SCALE = 256
# Spectra merge in this many groups first, then those in one task.
MERGE_GROUPS = 32

SPECTRUM_SCHEMA = "part long, count long, sums array<long>, values array<double>, vectors array<double>"


@dataclass
class Whitening:
    """Exact count and sums of the fitted vectors, and their components by falling variance."""

    count: int
    sums: list[int]
    components: np.ndarray  # one column for each component
    variances: np.ndarray
    total_variance: float
    identity_error: float | None

    @property
    def mean(self) -> np.ndarray:
        return np.array(self.sums, dtype=np.float64) / max(self.count, 1)

    @property
    def scaled_components(self) -> np.ndarray:
        """Components over the root of their variance; NaN for a component without variance."""
        spread = np.where(self.variances > 0, self.variances, np.nan)
        return self.components / np.sqrt(spread)


def integer_entries(vector: Column) -> Column:
    """Entries times 256, rounded down; null for a null vector and for one with null or non-finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch, its only column, as rows."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)


def _sum_over(vectors: DataFrame, width: int, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The flat sum, over all vectors, of what ``products`` makes of a block of them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + products(_matrix(batch, width)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "value"])

    rows = vectors.mapInArrow(add_up, "i long, value double").groupBy("i").agg(F.sum("value").alias("value"))
    return rows.toPandas().sort_values("i")["value"].to_numpy()


def _to_row(part: int, s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "count": [s.count], "sums": [s.sums], "values": [s.values], "vectors": [s.vectors.ravel()]})


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    total = Spectrum.empty(len(rows["sums"].iloc[0]))
    for row in rows.itertuples():
        total.merge(Spectrum(row.count, row.sums, row.values, row.vectors.reshape(len(row.values), -1)))
    return _to_row(rows["part"].iloc[0], total)


def _grown_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """One spectrum for each task's vectors, merged in two steps."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for batch in batches:
            spectrum.add(_matrix(batch, width))
        yield pa.RecordBatch.from_pandas(_to_row(0, spectrum), preserve_index=False)

    parts = vectors.mapInArrow(grow, SPECTRUM_SCHEMA).withColumn("part", F.spark_partition_id().cast("long"))
    some = parts.groupBy(F.col("part") % MERGE_GROUPS).applyInPandas(_merged, SPECTRUM_SCHEMA)
    row = some.groupBy().applyInPandas(_merged, SPECTRUM_SCHEMA).first()
    return Spectrum(row["count"], np.array(row["sums"]), np.array(row["values"]), np.array(row["vectors"]).reshape(width, width))


def fit_whitening(vectors: DataFrame, width: int, n_components: int) -> Whitening:
    """Fit to a table of distinct integer vectors of one width, its only column.

    The merged eigenbasis is close to that of the covariance but carries the rounding of
    many updates. A pass over all vectors takes the covariance within this basis, and the
    eigenvectors of that small matrix turn the basis to the components (Rayleigh-Ritz).
    A last pass measures how far the whitened covariance is from the identity. The
    driver sees matrices of the vectors' width, never vectors.
    """
    if vectors.isEmpty() or not width:
        return Whitening(0, [0] * width, np.zeros((width, 0)), np.zeros(0), 0.0, None)
    grown = _grown_spectrum(vectors, width)
    mean, basis = grown.sums / grown.count, grown.vectors

    def covariance(directions: np.ndarray) -> np.ndarray:
        def scatter(block: np.ndarray) -> np.ndarray:
            along = (block - mean) @ directions
            return along.T @ along

        k = directions.shape[1]
        return _sum_over(vectors, width, scatter).reshape(k, k) / grown.count

    variances, turn = np.linalg.eigh(covariance(basis))
    total = float(variances.sum())
    variances = np.where(variances > width * EPS * total, variances, 0)[::-1][:n_components]
    model = Whitening(grown.count, grown.sums.tolist(), (basis @ turn)[:, ::-1][:, :n_components], variances, total, None)
    varied = model.scaled_components[:, variances > 0]
    if varied.size:
        model.identity_error = float(np.abs(covariance(varied) - np.eye(varied.shape[1])).max())
    return model


def whiten(df: DataFrame, column: str, n_components: int) -> tuple[DataFrame, Whitening]:
    """Add ``whitened``, a struct of the exact distance from the mean and the whitened values.

    * Rows whose vector is null or holds a null or non-finite entry are dropped.
    * Equal vectors count once in the fit, and all get the same result.
    * A shorter vector counts as if zeros followed.
    * A component without variance (fewer distinct vectors than components, say) has null values.
    * An empty table gives no rows.
    * Other columns stay, but for one named ``whitened``, which is replaced.

    ``whitened.deviation`` is the sum over dimensions of ``(count * x - sum)^2``; it stays
    exact while it fits 64 bits, and Spark raises an error beyond.
    """
    spark = df.sparkSession
    entries = df.select(integer_entries(F.col(column)).alias("x")).where("x is not null")
    width = entries.agg(F.max(F.size("x"))).first()[0] or 0

    def padded(x: Column) -> Column:
        return F.concat(x, F.array_repeat(F.lit(0).cast("long"), width - F.size(x)))

    distinct = entries.select(padded(F.col("x")).alias("x")).distinct()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = fit_whitening(written(distinct.repartition(tasks), new_folder(spark, "distinct-vectors")), width, n_components)
    mean, components = model.mean, model.scaled_components

    @F.pandas_udf("array<double>")
    def along_components(x: pd.Series) -> pd.Series:
        values = (np.stack(x.to_list()) - mean) @ components if len(x) else np.zeros((0, components.shape[1]))
        return pd.Series([[None if np.isnan(v) else v for v in row] for row in values.tolist()], dtype=object)

    x = padded(integer_entries(F.col(column)))
    sums = F.array(*(F.lit(s).cast("long") for s in model.sums)) if width else F.array().cast("array<long>")
    apart = F.zip_with(x, sums, lambda a, s: F.lit(model.count).cast("long") * a - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: total + a * a)
    kept = df.where(integer_entries(F.col(column)).isNotNull())
    return kept.withColumn("whitened", F.struct(deviation.alias("deviation"), along_components(x).alias("values"))), model
