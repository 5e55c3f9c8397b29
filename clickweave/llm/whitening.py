"""PCA whitening of embeddings, using a covariance matrix that stays exact until eigendecomposition.

Values are quantized to integers, so sums are independent of row order and partitioning. Only sums of squares are
aggregated: one for each centred dimension and one for each pairwise sum of dimensions. Off-diagonal entries follow
from the polarisation identity ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. That subtraction is prone to
catastrophic cancellation in floating point, but is exact in integer arithmetic.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.arrays import from_matrix, to_matrix
from clickweave.llm.documents import restore_input_columns, prefix_input_columns
from clickweave.sources.files import read_text, write_text

# Caps the per-dimension and pairwise sums collected to the driver at about two million.
MAX_WIDTH = 2_048

# At this block size, values below the limit cannot overflow int64 sums. Larger values fall back to Python integers.
_ROWS_PER_BLOCK = 1_024
_SMALL_INT_LIMIT = 2**23

# Partial sums are split into digits of this many bits so that Spark can add arbitrarily large integers exactly.
_DIGIT_BITS = 40

# Below this fraction of the largest eigenvalue, a variance is indistinguishable from zero in double precision.
_RESOLUTION = 1e-11

_FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value ``c`` to the integer ``floor(scale * c) + offset``."""

    scale: int = 1_024
    offset: int = 100_000

    def blocks(self, vectors: pa.Array, centre: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of quantized vectors with ``centre`` subtracted."""
        shift = self.offset - centre
        for start in range(0, len(vectors), _ROWS_PER_BLOCK):
            quantized = np.floor(
                self.scale * to_matrix(vectors[start : start + _ROWS_PER_BLOCK])
            )
            if max(np.abs(quantized).max(), np.abs(shift).max()) < _SMALL_INT_LIMIT:
                yield quantized.astype(np.int64) + shift.astype(np.int64)
            else:
                yield np.frompyfunc(int, 1, 1)(quantized) + shift


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model fitted on ``n`` quantized vectors with per-dimension totals ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, sorted by descending ``variances`` and
    signed so that the largest-magnitude entry is positive. ``total_variance`` is the trace of the covariance matrix.
    """

    grid: QuantizationGrid
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_components: int = 8,
        grid: QuantizationGrid = QuantizationGrid(),
    ) -> "Whitening":
        """Fit on rows with a valid ``embedding``: the most common width and only finite, non-null values.

        Ties go to the smaller width, and empty vectors are invalid. Rows are not deduplicated, and other columns are
        ignored. Zero-variance components cannot be whitened and are dropped, so fewer than two distinct vectors yield
        no components. Repeated eigenvalues get an arbitrary orthogonal basis.
        """
        widths = vectors.where(_is_finite()).select(F.size("embedding").alias("width"))
        width, n = widths.groupBy("width").count().orderBy(
            F.desc("count"), "width"
        ).first() or (0, 0)
        if width > MAX_WIDTH:
            raise ValueError(
                f"the vectors are {width} wide, and at most {MAX_WIDTH} can be whitened"
            )
        if not n:
            return cls(grid, 0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0)
        valid_vectors = vectors.where(_is_usable(width))
        sums = _exact_sums(
            valid_vectors,
            grid,
            np.zeros(width, object),
            lambda block: block.sum(axis=0),
            width,
        )
        covariance = polarised_covariance(valid_vectors, grid, n, sums)

        variances, axes = (
            array[..., ::-1][..., :n_components] for array in np.linalg.eigh(covariance)
        )
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))]
        )
        has_variance = variances > _RESOLUTION * variances.max(initial=0)
        return cls(
            grid,
            n,
            sums,
            axes[:, has_variance],
            variances[has_variance],
            float(covariance.trace()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON at full precision. Fails without overwriting if the file already exists."""
        write_text(spark, path, json.dumps(asdict(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model to project new vectors, such as search queries, into the same space."""
        saved = json.loads(read_text(spark, path))
        sums = np.array(saved["sums"], object)
        variances = np.array(saved["variances"], float)
        axes = np.array(saved["axes"], float).reshape(len(sums), len(variances))
        return cls(
            QuantizationGrid(**saved["grid"]),
            saved["n"],
            sums,
            axes,
            variances,
            saved["total_variance"],
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Keep rows with a valid ``embedding`` of the fitted width and add ``whitened`` and ``deviation`` columns.

        ``whitened`` has one value per component. ``deviation`` is the exact sum of ``(n * x - sums) ** 2`` over the
        quantized vector ``x``, i.e. ``n ** 2`` times its squared distance from the mean, or null beyond 38 digits.
        Rows are transformed independently, so ids may be null or duplicated. Other columns pass through unless their
        names collide with an output column. Empty input gives an empty result.
        """

        @F.arrow_udf("whitened array<double>, deviation decimal(38, 0)")
        def whiten(embeddings: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(self._whiten, self.grid.blocks(embeddings, self.sums // self.n))
                )
            )

        transformed = vectors.where(_is_usable(len(self.sums))).select(
            *prefix_input_columns(vectors), whiten("embedding").alias("added")
        )
        return restore_input_columns(
            transformed.select("*", "added.*"), "whitened", "deviation"
        )

    def identity_error(self, transformed: DataFrame) -> float:
        """Return the maximum absolute difference between the population covariance of ``whitened`` and the identity."""
        whitened = F.col("whitened")
        indices = range(len(self.variances))
        error_columns = [
            F.covar_pop(whitened[i], whitened[j]) - int(i == j)
            for i in indices
            for j in indices[i:]
        ]
        errors = transformed.agg(F.count("*"), *error_columns).first()[1:]
        return max((abs(error) for error in errors if error is not None), default=0.0)

    def _whiten(self, block: np.ndarray) -> pa.StructArray:
        """Whiten a ``block`` centred on the floor of the mean, correcting for the fraction ``remainders / n``."""
        n, remainders = self.n, self.sums % self.n
        whitened = (block.astype(float) - (remainders / n).astype(float)) @ (
            self.axes / np.sqrt(self.variances)
        )
        fits_int64 = 2 * _SMALL_INT_LIMIT * n * len(remainders) < 2**63
        cross_terms = (
            block @ (remainders.astype(block.dtype) if fits_int64 else remainders)
        ).astype(object)
        deviations = (
            n * n * (block * block).sum(axis=1).astype(object)
            - 2 * n * cross_terms
            + remainders @ remainders
        )
        deviations = pa.array(
            np.where(deviations < 10**38, deviations, None), pa.decimal128(38)
        )
        return pa.StructArray.from_arrays(
            [from_matrix(whitened, np.float64), deviations], ["whitened", "deviation"]
        )


def polarised_covariance(
    vectors: DataFrame, grid: QuantizationGrid, n: int, sums: np.ndarray
) -> np.ndarray:
    """Compute the population covariance of ``n`` valid vectors after quantization, given their quantized ``sums``.

    Tasks centre on the floor of the mean to keep intermediate values small; the fractional part is corrected for later.
    Each entry is rounded only once, in the final division.
    """
    rows, columns = np.triu_indices(len(sums))
    sums_of_squares = _exact_sums(vectors, grid, sums // n, _summed_squares, len(rows))
    remainders = np.where(
        rows == columns, sums[rows] % n, sums[rows] % n + sums[columns] % n
    )
    scaled_variances = n * sums_of_squares - remainders**2

    diagonal = scaled_variances[rows == columns]
    numerators = np.where(
        rows == columns,
        2 * scaled_variances,
        scaled_variances - diagonal[rows] - diagonal[columns],
    )
    covariance = np.zeros((len(sums), len(sums)))
    covariance[rows, columns] = covariance[columns, rows] = numerators / (2 * n * n)
    return covariance


def _summed_squares(block: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each dimension and each pairwise sum of dimensions, in upper-triangular order."""
    dimensions = np.ascontiguousarray(block.T)
    totals = []
    for index, dimension in enumerate(dimensions):
        terms = dimensions[index:] + dimension
        terms[0] = dimension
        totals.append(np.einsum("ij,ij->i", terms, terms))
    return np.concatenate(totals)


def _exact_sums(
    vectors: DataFrame,
    grid: QuantizationGrid,
    centre: np.ndarray,
    aggregate: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``aggregate`` to each quantized block and sum the length-``size`` results exactly, as Python integers."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for block in grid.blocks(batch["embedding"], centre)
        )
        totals = sum(
            (aggregate(block).astype(object) for block in blocks),
            np.zeros(size, object),
        )
        for shift in range(0, np.abs(totals).max().bit_length(), _DIGIT_BITS):
            digit = (
                np.sign(totals) * ((np.abs(totals) >> shift) % 2**_DIGIT_BITS)
            ).astype(np.int64)
            yield pa.record_batch(
                {"cell": np.arange(size), "shift": np.full(size, shift), "digit": digit}
            )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, "cell long, shift long, digit long"
    )
    digit_sums = (
        partial_sums.where("digit != 0").groupBy("cell", "shift").sum("digit").toArrow()
    )
    cells, shifts, values = map(np.asarray, digit_sums.columns)
    totals = np.zeros(size, object)
    np.add.at(totals, cells, values.astype(object) << shifts.astype(object))
    return totals


def _is_finite() -> Column:
    """Check that ``embedding`` is non-empty and within float32 range. A null element makes the NaN check null."""
    has_no_nan = ~F.array_contains("embedding", F.lit(float("nan")).cast("float"))
    return (
        (F.array_min("embedding") >= -_FLOAT32_MAX)
        & (F.array_max("embedding") <= _FLOAT32_MAX)
        & has_no_nan
    )


def _is_usable(width: int) -> Column:
    return (F.size("embedding") == width) & _is_finite()
