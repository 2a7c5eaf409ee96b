"""Randomized singular value decomposition of a tall sparse matrix (Halko et al., 2011).

The matrix is a DataFrame with one row per matrix row, stored as `columns` and `values` arrays. It
is only used in matrix products, which run on the executors that hold its rows. The driver only
handles matrices of roughly `n_columns` by `rank`. The final product also yields the singular values
(the Nyström method), which saves a pass over the data.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from streetledger.llm.words import Batches

OVERSAMPLING = 8
ROWS_PER_BATCH = 32
ROWS_PER_BLOCK = 64
# Eigenvalues below this fraction of the largest are single-precision rounding noise.
NOISE_THRESHOLD = 1e-6

RowTransform = Callable[[Batches], Batches]


def _partial_gram_product(
    basis: Broadcast, to_rows: RowTransform, batches: Batches
) -> Batches:
    """Yield one partition's contribution to `A.T @ A @ basis`, in row blocks."""
    local_basis = np.ascontiguousarray(basis.value)
    product = np.zeros_like(local_basis)
    has_rows = False
    for batch in to_rows(batches):
        columns, values = (
            batch[name].flatten().to_numpy() for name in ("columns", "values")
        )
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["columns"])
        )
        for start in range(0, len(batch), ROWS_PER_BATCH):
            tile = slice(*np.searchsorted(row_indices, [start, start + ROWS_PER_BATCH]))
            has_rows = True
            active_columns, column_indices = np.unique(
                columns[tile], return_inverse=True
            )
            dense = np.zeros((ROWS_PER_BATCH, len(active_columns)), np.float32)
            dense[row_indices[tile] - start, column_indices] = values[tile]
            product[active_columns] += dense.T @ (
                dense @ local_basis.take(active_columns, axis=0)
            )
    if has_rows:
        starts = range(0, len(product), ROWS_PER_BLOCK)
        blocks = [product[start : start + ROWS_PER_BLOCK].tobytes() for start in starts]
        yield pa.record_batch({"start": list(starts), "slab": blocks})


def _sum_partial_products(shares: pa.Table) -> pa.Table:
    blocks = (np.frombuffer(block.as_buffer(), np.float32) for block in shares["slab"])
    total = sum(block.astype(float) for block in blocks).astype(np.float32)
    return pa.table({"start": shares["start"][:1], "slab": [total.tobytes()]})


def _compute_gram_product(
    matrix: DataFrame, to_rows: RowTransform, basis: np.ndarray
) -> np.ndarray:
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(basis)
    schema = "start long, slab binary"
    partial_products = matrix.mapInArrow(
        partial(_partial_gram_product, broadcast_basis, to_rows), schema
    )
    blocks = (
        partial_products.groupBy("start")
        .applyInArrow(_sum_partial_products, schema)
        .toArrow()
        .sort_by("start")
    )
    broadcast_basis.destroy()
    return np.frombuffer(b"".join(blocks["slab"].to_pylist()), np.float32).reshape(
        basis.shape
    )


def randomized_svd(
    matrix: DataFrame,
    n_columns: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
    to_rows: RowTransform = iter,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty matrix's top singular values and right singular vectors (as columns).

    `to_rows` derives the matrix rows from the input on each pass, so they need not be materialized.
    """
    shape = n_columns, min(rank + OVERSAMPLING, n_columns)
    basis = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(power_iterations + 1):
        product = _compute_gram_product(matrix, to_rows, basis)
        projected = basis.T.astype(float) @ product
        basis, r_factor = np.linalg.qr(product)
    pseudoinverse = np.linalg.pinv(
        (projected + projected.T) / 2, NOISE_THRESHOLD, hermitian=True
    )
    eigenvalues, eigenvectors = np.linalg.eigh(r_factor @ pseudoinverse @ r_factor.T)
    top_eigenvectors = eigenvectors[:, ::-1][:, :rank].astype(np.float32)
    return np.sqrt(eigenvalues[::-1][:rank].clip(0)), basis @ top_eigenvectors
