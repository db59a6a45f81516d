"""Whitening of embeddings: uncorrelated components of variance one.

Each task grows an eigendecomposition from its rows (see ``spectra``), and the
spectra are combined by further updates of rank one, in two steps, so that no
task and not the driver gets one for every input partition.  A Rayleigh-Ritz step then
refines the result: all rows are projected on the eigenvectors found, and the
small covariance of the projections corrects what rounding left.

At most a few matrices of the vectors' length squared reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.spectra import EPSILON, Spectrum
from shelfscan.llm.tables import stored
from shelfscan.llm.vectors import finite, matrix, usable_vectors

COMPONENTS = 32
# Tasks that each combine a share of the input partitions' spectra.
COMBINING_TASKS = 32
# Embedding entries are reported on this grid, moved clear of zero.
GRID, OFFSET = 64, 1_000_000
SPECTRUM_SCHEMA = "part int, n bigint, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


@dataclass
class Whitening:
    """What whitens vectors: subtract ``sums / n``, then project on ``directions`` (columns) and divide by ``scales``."""

    n: int
    sums: list
    eigenvalues: np.ndarray
    directions: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) / max(self.n, 1) for s in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance that each direction explains."""
        return self.eigenvalues / self.eigenvalues.sum() if len(self.eigenvalues) else self.eigenvalues

    def apply(self, vectors: np.ndarray, components: int) -> np.ndarray:
        k = min(components, self.rank)
        return (vectors - self.mean) @ self.directions[:, :k] / np.sqrt(self.eigenvalues[:k])

    @property
    def rank(self) -> int:
        """Number of directions whose variance is more than rounding error."""
        if not len(self.eigenvalues):
            return 0
        least = EPSILON * len(self.eigenvalues) * max(self.eigenvalues[0], EPSILON * float((self.mean**2).max()))
        return int((self.eigenvalues > least).sum())


def spectrum_row(part: int, found: Spectrum) -> pa.RecordBatch:
    lists = [pa.array([x.ravel().tolist()], pa.list_(pa.float64())) for x in (found.mean, found.values, found.vectors)]
    names = ["part", "n", "mean", "eigenvalues", "eigenvectors"]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([found.n]), *lists], names)


def combined(vectors: DataFrame, length: int) -> Spectrum:
    """Spectrum of all rows of ``vec``."""

    def grow(batches):
        found = Spectrum.empty(length)
        for batch in batches:
            found.add_rows(matrix(batch["vec"], length))
        if found.n:
            yield spectrum_row(0, found)

    def merge(table: pa.Table) -> pa.Table:
        total = Spectrum.empty(length)
        for row in table.to_pylist():
            values, basis = np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(length, length)
            total.add_spectrum(Spectrum(row["n"], np.array(row["mean"]), values, basis))
        return pa.Table.from_batches([spectrum_row(0, total)])

    parts = vectors.select("vec").mapInArrow(grow, SPECTRUM_SCHEMA)
    dealt = parts.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(COMBINING_TASKS)))
    shares = dealt.groupBy("part").applyInArrow(merge, SPECTRUM_SCHEMA)
    row = shares.withColumn("part", F.lit(0)).groupBy("part").applyInArrow(merge, SPECTRUM_SCHEMA).first()
    return Spectrum(row["n"], np.array(row["mean"]), np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(length, length))


def covariance(vectors: DataFrame, length: int, n: int, project) -> np.ndarray:
    """Covariance, with divisor ``n``, of what ``project`` makes of the rows of ``vec``; it must have a mean near zero."""

    def products(batches):
        total = 0
        for batch in batches:
            made = project(matrix(batch["vec"], length))
            made = np.column_stack([made, np.ones(len(made))])
            total = total + made.T @ made
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["products"])

    cells = vectors.select("vec").mapInArrow(products, "products array<double>").select(F.posexplode("products"))
    sums = cells.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    side = int(len(sums) ** 0.5)
    total = np.array([r["total"] for r in sums]).reshape(side, side) / n
    means = total[-1, :-1]
    return total[:-1, :-1] - np.outer(means, means)


def fit(vectors: DataFrame, length: int) -> Whitening:
    """The whitening of all rows of ``vec``, finite vectors of the given length."""
    sums = vectors.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.get("vec", F.lit(i))).alias(f"s{i}") for i in range(length)]).first()
    if not sums["n"]:
        return Whitening(0, [], np.empty(0), np.empty((0, 0)))
    basis = combined(vectors, length).vectors
    mean = np.array([float(s) / sums["n"] for s in sums[1:]])
    values, turn = np.linalg.eigh(covariance(vectors, length, sums["n"], lambda rows: (rows - mean) @ basis))
    directions = (basis @ turn)[:, ::-1]
    # A direction's sign is open: its largest entry is made positive.
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(length)]
    return Whitening(sums["n"], list(sums[1:]), np.maximum(values[::-1], 0), directions * np.where(largest < 0, -1, 1))


def identity_error(vectors: DataFrame, length: int, model: Whitening, components: int) -> float:
    """Largest entry, in size, of the whitened rows' covariance minus the identity."""
    k = min(components, model.rank)
    if not k:
        return 0.0
    return float(np.abs(covariance(vectors, length, model.n, lambda rows: model.apply(rows, k)) - np.eye(k)).max())


def with_whitened(vectors: DataFrame, length: int, model: Whitening, components: int) -> DataFrame:
    """Add ``whitened``, up to ``components`` numbers in falling order of variance, to the rows of ``vec``."""

    def apply(batches):
        for batch in batches:
            made = model.apply(matrix(batch["vec"], length), components)
            ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(apply, f"{columns}, whitened array<double>")


def whitened(rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, whitened`` for every row whose vector is finite.

    Other vectors, and those of an unusual length, are left out; repeated rows
    all count.  Directions in which the vectors don't vary give no component,
    so there may be fewer than ``components``, and none for a single vector.
    Other columns of ``rows`` are ignored.
    """
    vectors, length = usable_vectors(rows, id_col, vector_col)
    vectors = stored(vectors, "vectors")
    return with_whitened(vectors, length, fit(vectors, length), components).select(F.col("id").alias(id_col), "whitened")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding on a whole-number grid, with each row's squared distance from the mean.

    ``deviation`` is that distance times the squared number of rows, summed
    exactly; it is NULL where a long can't hold it.
    """
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").filter(finite(F.col("embedding").cast("array<double>")))
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("long") + OFFSET)
    usable, length = usable_vectors(rows.select("vec_id", on_grid.alias("x")), "vec_id", "x")
    vectors = stored(usable.select("id", F.col("vec").cast("array<bigint>").alias("vec")), "grid-vectors")
    model = fit(vectors, length)
    error = identity_error(vectors, length, model, COMPONENTS)

    exact = "decimal(38,0)"
    apart = F.zip_with("vec", F.lit([int(s) for s in model.sums]).cast("array<bigint>"), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    total = F.aggregate(apart, F.lit(0).cast(exact), lambda a, d: (a + (d * d).cast(exact)).cast(exact))
    measured = vectors.select("id", "vec", total.try_cast("bigint").alias("deviation"))
    explained = F.lit([float(x) for x in model.explained]).cast("array<double>")
    return (
        with_whitened(measured, length, model, COMPONENTS)
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias("vec_id"),
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
