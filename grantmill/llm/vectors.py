"""Convert embeddings to integer vectors, so that sums and distances are exact and deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    floor,
    forall,
    format_string,
    greatest,
    raise_error,
    size,
    transform,
    when,
)


def to_integer_vectors(
    embeddings: DataFrame, scale: int, **extra_columns: Column
) -> DataFrame:
    """Return ``vec_id``, ``vector`` (``floor(scale * x)`` for each ``x`` in ``embedding``) and ``extra_columns``.

    Rows are dropped if ``vec_id`` or the embedding is null, or if any component is null, NaN or infinite.
    If a component is so large that a squared distance could overflow 64 bits, the job fails with an error naming it.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    error_message = format_string(
        f"vector %s has the component %s, too large for the scale {scale}",
        "vec_id",
        max_abs,
    )
    is_too_large = ((max_abs * scale + 1) ** 2 * size(embedding) >= 2.0**61) & is_finite
    vector = when(is_too_large, raise_error(error_message)).otherwise(
        transform(embedding, lambda x: floor(x * scale))
    )
    return embeddings.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
