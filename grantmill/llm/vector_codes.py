"""Product quantization of embeddings (Jégou, Douze and Schmid, 2011) using integer arithmetic.

Each vector is split into equal-length subvectors (*parts*), and each subvector is encoded as the index of the
nearest centroid (*entry*) in the codebook for its position. Codebooks are trained with Lloyd's algorithm (k-means).
Subvectors are grouped by ``OWNER_KEY``: position, assigned centroid, and a salt that keeps groups small even for
skewed clusters. The data is bucketed on this key, so summing and reassigning a group needs no shuffle, and only
subvectors that change cluster are shuffled. Each round's state is written to shared storage to survive executor loss.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    desc,
    expr,
    from_json,
    lit,
    size,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from grantmill.llm.arrays import to_binary_array
from grantmill.llm.corpus import LARGE_ROW_WRITE_OPTIONS, workspace
from grantmill.llm.vectors import to_integer_vectors
from grantmill.sources.buckets import Buckets
from grantmill.sources.parquet import write_parquet
from grantmill.sources.scratch import ScratchFolder, create_scratch_folder

OWNER_KEY = ("position", "entry", "salt")

# Target bytes of vector data per salt value, which determines the number of salts.
SALT_BYTES = 32 << 20

# Each row packs subvectors with the same ``OWNER_KEY`` and the same nearest centroid (``target``).
_MEMBERS_SCHEMA = (
    "position int, entry int, salt int, target int, parts binary, state string"
)
_COMPONENT_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class Codebooks:
    """Centroids (``entries``) of shape ``(n_parts, n_entries, width)``, for embeddings multiplied by ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        n_parts, _, width = self.entries.shape
        return n_parts * width


def learn_codebooks(
    embeddings: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    *,
    n_rounds: int = 6,
    scale: int = 4096,
    salt_bytes: int = SALT_BYTES,
) -> Codebooks:
    """Train codebooks on the ``to_integer_vectors`` output with the most common length divisible by ``n_parts``.

    If lengths are equally common, the shortest is used. Centroids are initialized from the first vectors ordered by
    ``vec_id``, then by value. With fewer than ``n_entries`` vectors there are fewer centroids, and with no vectors
    the codebooks are empty. Each round assigns every subvector to its nearest centroid (lowest index on ties) and
    sets each centroid to the floored mean of its cluster. Centroids of empty clusters are left unchanged. Duplicate
    rows are counted separately.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError("there must be at least one part, and from 1 to 256 entries")
    length = size("embedding")
    divisible_vectors = to_integer_vectors(
        embeddings.where((length > 0) & (length % n_parts == 0)), scale, length=length
    )
    if not (
        most_common := divisible_vectors.groupBy("length")
        .count()
        .orderBy(desc("count"), "length")
        .first()
    ):
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)
    dimensions, n_vectors = most_common
    vectors = to_integer_vectors(embeddings.where(length == dimensions), scale)
    seed_vectors = np.array(
        [
            row.vector
            for row in vectors.orderBy("vec_id", "vector").limit(n_entries).collect()
        ]
    )
    entries = _split_subvectors(seed_vectors, n_parts)

    spark = embeddings.sparkSession
    n_salts = math.ceil(n_vectors * dimensions * _COMPONENT_DTYPE.itemsize / salt_bytes)
    buckets = Buckets(OWNER_KEY, max(n_salts, spark.sparkContext.defaultParallelism))
    with workspace(spark):
        folder = create_scratch_folder(spark)
        initial_members = vectors.select("vector").mapInArrow(
            partial(_assign_initial_members, entries, n_salts), _MEMBERS_SCHEMA
        )
        write_parquet(
            initial_members,
            (folder / "members").path,
            ["state"],
            LARGE_ROW_WRITE_OPTIONS,
        )
        for round_no in range(1, n_rounds + 1):
            members = settle(folder, buckets)
            entries = _update_centroids(members, entries)
            if round_no < n_rounds:
                folder, previous_folder = create_scratch_folder(spark), folder
                buckets.write(
                    reassign(members, entries),
                    folder / "members",
                    ["state"],
                    LARGE_ROW_WRITE_OPTIONS,
                )
                previous_folder.remove()
    return Codebooks(entries, scale)


def settle(folder: ScratchFolder, buckets: Buckets) -> DataFrame:
    """Shuffle the stored ``leaving`` members into their new buckets, and return all members, bucketed by key."""
    schema = StructType.fromDDL(_MEMBERS_SCHEMA)
    reassigned = (
        folder.spark.read.schema(schema)
        .parquet((folder / "members").path)
        .where("state = 'leaving'")
    )
    repartitioned = buckets.spread(
        reassigned.withColumn("entry", col("target")).drop("state")
    )
    buckets.write(
        repartitioned,
        folder / "members" / "state=arrived",
        options=LARGE_ROW_WRITE_OPTIONS,
    )
    return buckets.read(folder / "members", schema).where("state != 'leaving'")


def reassign(residents: DataFrame, entries: np.ndarray) -> DataFrame:
    """Assign each subvector to its nearest centroid, marking it ``leaving`` if that changed and ``staying`` if not."""

    def reassign_group(key: tuple, members: pa.Table) -> pa.Table:
        position, entry, salt = (value.as_py() for value in key)
        return pa.table(
            _group_by_nearest_centroid(
                position,
                entry,
                salt,
                _unpack_subvectors(members, entries),
                entries[position],
            )
        )

    return residents.groupBy(*OWNER_KEY).applyInArrow(reassign_group, _MEMBERS_SCHEMA)


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, **extra_columns: Column
) -> DataFrame:
    """Encode each row of ``to_integer_vectors``, returning ``vec_id``, ``code``, ``error`` and ``extra_columns``.

    The code has one byte per subvector. The error is the squared distance between the vector and its
    reconstruction by ``decode_vectors``. Both are null if the vector's length does not match the codebooks.
    Ties between centroids resolve to the lowest index.
    """

    @arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        is_valid = pc.equal(
            pc.list_value_length(vectors), codebooks.dimensions
        ).to_numpy(zero_copy_only=False)
        is_valid &= codebooks.entries.size > 0
        n_parts = len(codebooks.entries)
        codes = np.zeros((len(vectors), n_parts), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        if is_valid.any():
            for position, parts in enumerate(
                _split_subvectors(_to_matrix(vectors.filter(is_valid)), n_parts)
            ):
                nearest = _find_nearest_centroids(parts, codebooks.entries[position])
                codes[is_valid, position] = nearest
                errors[is_valid] += np.square(
                    parts - codebooks.entries[position][nearest]
                ).sum(axis=1)
        packed = to_binary_array(codes.ravel(), np.arange(len(vectors) + 1) * n_parts)
        columns = [
            pc.if_else(is_valid, column, None) for column in (packed, pa.array(errors))
        ]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    extra_struct = struct(
        *(column.alias(name) for name, column in extra_columns.items())
    )
    vectors = to_integer_vectors(embeddings, codebooks.scale, others=extra_struct)
    return vectors.withColumn("coded", encode("vector")).select(
        "vec_id", "coded.*", "others.*"
    )


def decode_vectors(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct the integer vector for a code by concatenating its centroids."""
    entries = from_json(
        lit(str(codebooks.entries.tolist())), "array<array<array<long>>>"
    )
    indices = (
        conv(F.hex(substring(code, i + 1, 1)), 16, 10).cast("int")
        for i in range(len(codebooks.entries))
    )
    return concat(*(entries[position][index] for position, index in enumerate(indices)))


def _update_centroids(residents: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Recompute the centroids from per-group partial sums. Only one row per centroid is collected to the driver."""

    def sum_group(key: tuple, members: pa.Table) -> pa.Table:
        position, entry, _ = key
        parts = _unpack_subvectors(members, entries)
        return pa.table(
            {
                "position": [position],
                "entry": [entry],
                "n": [len(parts)],
                "sums": [parts.sum(axis=0)],
            }
        )

    partial_sums = residents.groupBy(*OWNER_KEY).applyInArrow(
        sum_group, "position int, entry int, n long, sums array<long>"
    )
    sum_exprs = (expr(f"sum(sums[{dim}])") for dim in range(entries.shape[2]))
    updated = entries.copy()
    for position, entry, n_members, *totals in (
        partial_sums.groupBy("position", "entry").agg(F.sum("n"), *sum_exprs).collect()
    ):
        updated[position, entry] = [total // n_members for total in totals]
    return updated


def _assign_initial_members(
    entries: np.ndarray, n_salts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign every subvector to its initial centroid. Each batch uses a single salt to keep the packed rows large."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in batches:
        salt = int(rng.integers(n_salts))
        for position, parts in enumerate(
            _split_subvectors(_to_matrix(batch["vector"]), len(entries))
        ):
            yield _group_by_nearest_centroid(
                position, -1, salt, parts, entries[position]
            )


def _group_by_nearest_centroid(
    position: int, entry: int, salt: int, parts: np.ndarray, codebook: np.ndarray
) -> pa.RecordBatch:
    nearest = _find_nearest_centroids(parts, codebook)
    targets = np.flatnonzero(np.bincount(nearest)).astype(np.int32)
    key_columns = {
        name: np.full(len(targets), value, np.int32)
        for name, value in zip(OWNER_KEY, (position, entry, salt))
    }
    packed = [
        parts[nearest == target].astype(_COMPONENT_DTYPE).tobytes()
        for target in targets
    ]
    states = ["staying" if target == entry else "leaving" for target in targets]
    return pa.record_batch(
        key_columns | {"target": targets, "parts": packed, "state": states}
    )


def _find_nearest_centroids(parts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each subvector's nearest centroid index. Its own squared norm cannot affect the argmin and is omitted."""
    return (np.square(codebook).sum(axis=1) - 2 * (parts @ codebook.T)).argmin(axis=1)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _split_subvectors(vectors: np.ndarray, n_parts: int) -> np.ndarray:
    """Split the vectors into subvectors, returning an array of shape ``(n_parts, n_vectors, width)``."""
    return vectors.reshape(len(vectors), n_parts, -1).transpose(1, 0, 2)


def _unpack_subvectors(members: pa.Table, entries: np.ndarray) -> np.ndarray:
    components = np.frombuffer(b"".join(members["parts"].to_pylist()), _COMPONENT_DTYPE)
    return components.astype(np.int64).reshape(-1, entries.shape[2])
