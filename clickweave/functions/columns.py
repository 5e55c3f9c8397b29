"""Column expressions shared by the operators. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_COLUMNS = ["cookie", "node"]

# Default embedding dimension.
VECTOR_WIDTH = 64

# Scores are compared to nine decimal places, so floating-point summation order cannot break a tie.
SCORE_SCALE = 1e9


def score_sort_key(score: str | Column) -> Column:
    """Return a sort key that compares scores to nine decimal places."""
    return F.rint(_to_column(score) * SCORE_SCALE)


def nan_to_null(value: str | Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def seeded_hash(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a deterministic 64-bit hash of the row's keys, independent of partitioning and row order.

    Unlike ``rand``, it is stable across repartitioning and task retries. Different salts give
    uncorrelated values for the same seed.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """Map ``seeded_hash`` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)


def is_valid_vector(vector: str | Column, width: int) -> Column:
    """Check that the vector consists of exactly ``width`` finite values."""
    # With no match, array_contains returns null rather than false if the array contains a null.
    has_no_missing = F.array_contains(
        vector, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    is_finite = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    return has_no_missing & (F.size(vector) == width) & is_finite


def dot(left: str, right: str) -> Column:
    """Compute the inner product of two equal-length vector columns in double precision.

    Spark interprets lambdas but generates code for plain arithmetic, so the sum is unrolled for the default
    width, which is four times as fast. Keeping the loop as a fallback also makes Spark split the unrolled sum
    into methods small enough for the JVM to JIT-compile.
    """
    unrolled_sql = " + ".join(
        f"double({left}[{i}]) * double({right}[{i}])" for i in range(VECTOR_WIDTH)
    )
    loop_sql = f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, product) -> total + product)"
    return F.expr(f"if(size({left}) = {VECTOR_WIDTH}, {unrolled_sql}, {loop_sql})")


def norm(vector: str | Column) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def random_vector(
    seed: int, salt: str, key: str | Column, width: int, scale: float
) -> Column:
    """Generate ``width`` pseudo-random floats between ``-scale`` and ``scale``, deterministic per key."""
    # Pass the key's hash in as array elements, since Spark's optimizer can lose track of a column captured by a lambda.
    repeated_hash = F.array_repeat(seeded_hash(seed, salt, key), width)
    return F.transform(
        repeated_hash,
        lambda key_hash, i: (F.xxhash64(key_hash, i) * (scale / 2**63)).cast("float"),
    )


def _to_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value
