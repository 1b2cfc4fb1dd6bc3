"""Whiten embeddings with MLlib's ``BlockMatrix``, so that their components are uncorrelated with unit variance.

The centred vectors are indexed and stored as the rows of a distributed block matrix ``X``. The size of the scatter
matrix ``X^T X`` depends only on the embedding dimension, so its eigenvectors are computed on the driver. Dividing them
by their standard deviations gives the whitening matrix, and multiplying ``X`` by that gives the whitened rows.

A vector is valid unless it is null, empty or contains a null, NaN or infinite entry.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellcycle.functions.numeric import all_finite
from wellcycle.llm.frames import stage
from wellcycle.scratch import new_scoped_path, scratch_scope

BLOCK_VALUES = 1 << 18
# Keep Parquet row groups small, because the reader decodes a whole row group of blocks at once.
BLOCK_FILE_OPTIONS = {"parquet.block.row.count.limit": 4, "compression": "zstd"}
# Limit memory use: a multiplication task holds all its blocks at once, and the driver holds every block's coordinates.
TASK_BLOCKS = 16
SLAB_BLOCKS = 1 << 16
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_BITS = 33


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A PCA whitening transform fitted on ``n`` vectors.

    Attributes:
        n: the number of training vectors.
        sums: the per-dimension sums of the training vectors.
        variances: the retained eigenvalues of the population covariance (divisor ``n``), in descending order.
        axes: the corresponding unit eigenvectors, as columns. The largest-magnitude entry of each is positive.
        total_variance: the trace of the covariance matrix.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred vectors."""
        return self.axes / np.sqrt(self.variances)


def filter_valid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Return the rows with a valid vector."""
    return embeddings.where(all_finite(f"`{column}`"))


def whiten(
    embeddings: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> tuple[WhiteningModel, DataFrame]:
    """Fit a whitening model on all valid vectors, and return it along with their rows plus a ``whitened`` array column.

    If dimensions differ, only vectors of the most common dimension are used, with ties going to the larger. Duplicate
    rows and rows with nulls in other columns are all used and returned. An existing ``whitened`` column is replaced.

    Keeps up to ``n_components`` components (all by default). Zero-variance directions are dropped, so a single vector
    or identical vectors yield empty arrays. Components with equal variance get arbitrary orthogonal axes. Empty input
    returns no rows and a zero-dimensional model.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("ask for at least one component")
    with scratch_scope(embeddings.sparkSession):
        dim_counts = (
            filter_valid_vectors(embeddings, column)
            .groupBy(F.size(column).alias("width"))
            .count()
        )
        dim, n = dim_counts.orderBy(F.desc("count"), F.desc("width")).first() or (0, 0)
        rows = _index_vectors(embeddings, column, dim)
        sums = rows.select(F.posexplode("vector")).groupBy("pos").sum("col").collect()
        sums = np.array([total for _, total in sorted(sums)])
        centred = _CentredBlockMatrix(rows, n, sums / max(n, 1))
        model = _compute_principal_axes(
            n, sums, centred.scatter() / max(n, 1), n_components
        )
        return model, stage(centred.times(model.matrix), "whitened", outlive_scope=True)


def apply_whitening(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened`` to new rows as ``whiten`` does, dropping vectors whose dimension differs from the model's."""
    with scratch_scope(embeddings.sparkSession):
        rows = _index_vectors(embeddings, column, len(model.sums))
        centred = _CentredBlockMatrix(rows, rows.count(), model.sums / max(model.n, 1))
        return stage(centred.times(model.matrix), "whitened", outlive_scope=True)


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the identity and the covariance of the first ``n_components``."""
    pairs = combinations_with_replacement(range(n_components), 2)
    errors = [
        f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})"
        for i, j in pairs
    ]
    return (
        max(error or 0.0 for error in whitened.selectExpr(*errors).first())
        if errors
        else 0.0
    )


def _compute_principal_axes(
    n: int, sums: np.ndarray, covariance: np.ndarray, n_components: int | None
) -> WhiteningModel:
    variances, axes = (np.flip(part, -1) for part in np.linalg.eigh(covariance))
    # Variance below this noise floor is rounding error from the eigendecomposition and the mean subtraction.
    precision = len(sums) * np.finfo(float).eps
    noise_floor = precision * variances.max(initial=0) + n * np.square(
        precision * sums / max(n, 1)
    ).max(initial=0)
    retained = np.flatnonzero(variances > noise_floor)[:n_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[retained]]
    return WhiteningModel(
        n,
        sums,
        variances[retained],
        axes[:, retained] * signs,
        float(covariance.trace()),
    )


def _index_vectors(embeddings: DataFrame, column: str, dim: int) -> DataFrame:
    """Return each valid ``record`` with its ``vector`` as doubles and a contiguous zero-based ``index``.

    The index is derived from per-partition offsets to avoid shuffling the records.
    """
    records = (
        filter_valid_vectors(embeddings, column)
        .where(F.size(column) == dim)
        .select(F.struct("*").alias("record"))
    )
    records = stage(
        records.withColumn("id", F.monotonically_increasing_id()), "embeddings"
    )
    rows = records.withColumn("task", F.shiftright("id", ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    partition_offsets = stage(
        rows.groupBy("task").count().select("task", offset.alias("start")), "first-rows"
    )
    index = F.col("start") + F.col("id") % (1 << ROW_BITS)
    vector = F.col("record")[column].cast("array<double>")
    return rows.join(partition_offsets, "task").select(
        "record", vector.alias("vector"), index.alias("index")
    )


class _CentredBlockMatrix:
    """Indexed, mean-centred vectors, stored as row blocks and multiplied one slab (a batch of blocks) at a time."""

    def __init__(self, rows: DataFrame, n: int, mean: np.ndarray):
        self.rows = rows
        self.n = n
        self.width = len(mean)
        self.spark = rows.sparkSession
        self.block_rows = max(BLOCK_VALUES // max(self.width, 1), 1)
        centred = F.zip_with(
            "vector", F.lit(mean), lambda value, centre: value - centre
        ).alias("centred")
        indexed = rows.select(
            F.expr(f"index DIV {self.block_rows} AS block"), "index", centred
        ).repartition("block")
        grouped = indexed.groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("index", "centred"))).alias("rows")
        )
        matrix = _build_dense_matrix_struct(
            F.size("rows"), self.width, F.flatten("rows.centred")
        )
        self.blocks = _materialize_blocks(grouped.select("block", matrix))

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X^T X``."""
        total = np.zeros((self.width, self.width))
        for first_block, n_rows, n_tasks in self._slabs():
            slab = self._slab(first_block, n_rows)
            transposed = slab.transpose()
            # The product is a single block, so split the inner dimension to avoid sending all rows to one task.
            product = BlockMatrix(
                _get_java_matrix(transposed).multiply(_get_java_matrix(slab), n_tasks),
                self.width,
                self.width,
            )
            total += product.toLocalMatrix().toArray()
            _clean_shuffle_dependencies(product)
        return total

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Multiply by ``matrix`` and return each record with its row of the product as ``whitened``."""
        n_columns = matrix.shape[1]
        if not self.n or not n_columns:
            return self.rows.select("record.*").withColumn(
                "whitened", F.array().cast("array<double>")
            )
        products = reduce(
            DataFrame.union, (self._slab_times(matrix, *slab) for slab in self._slabs())
        )
        # Product blocks are stored in column-major order.
        row_expr = (
            f"transform(sequence(0, {n_columns - 1}), j -> values[j * numRows + i])"
        )
        projected = products.selectExpr(
            "block", f"posexplode(transform(sequence(0, numRows - 1), i -> {row_expr}))"
        )
        projected = projected.selectExpr(
            f"block * {self.block_rows} + pos AS index", "col"
        )
        whitened = F.col("record").withField("whitened", F.col("col")).alias("record")
        return self.rows.join(projected, "index").select(whitened).select("record.*")

    def _slabs(self) -> Iterator[tuple[int, int, int]]:
        """Yield the first block index, row count and number of multiplication tasks for each slab."""
        for first_block in range(0, math.ceil(self.n / self.block_rows), SLAB_BLOCKS):
            n_rows = min(
                self.n - first_block * self.block_rows, SLAB_BLOCKS * self.block_rows
            )
            n_blocks = math.ceil(n_rows / self.block_rows)
            n_cores = self.spark.sparkContext.defaultParallelism
            yield first_block, n_rows, max(
                math.ceil(n_blocks / TASK_BLOCKS), min(n_blocks, n_cores)
            )

    def _slab(
        self, first_block: int, n_rows: int, n_col_blocks: int = 1
    ) -> BlockMatrix:
        """Return a slab as a ``BlockMatrix``, with its blocks assigned round-robin to ``n_col_blocks`` block columns."""
        blocks = self.blocks.where(
            F.col("block").between(first_block, first_block + SLAB_BLOCKS - 1)
        )
        indexed_blocks = blocks.selectExpr(
            f"struct(block - {first_block}, block % {n_col_blocks})", "matrix"
        )
        return _build_block_matrix(
            indexed_blocks,
            self.block_rows,
            self.width,
            n_rows,
            n_col_blocks * self.width,
        )

    def _slab_times(
        self, matrix: np.ndarray, first_block: int, n_rows: int, n_tasks: int
    ) -> DataFrame:
        """Multiply a slab by ``matrix`` and return the blocks of the product.

        MLlib partitions a product over a square grid of tasks, so a single block column would use only one grid column.
        To use the whole grid, spread the blocks over several block columns and multiply by a block-diagonal matrix with
        one copy of ``matrix`` for each.
        """
        n_col_blocks = math.isqrt(n_tasks - 1) + 1
        n_columns = matrix.shape[1]
        copies = self.spark.createDataFrame(
            pa.table({"values": [matrix.ravel()]})
        ).select(
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_col_blocks - 1))).alias(
                "block"
            ),
            _build_dense_matrix_struct(F.lit(self.width), n_columns, F.col("values")),
        )
        # The operand with more partitions determines the number of tasks in the grid.
        copies = (
            _materialize_blocks(copies)
            .repartition(n_col_blocks**2)
            .selectExpr("struct(block, block)", "matrix")
        )
        block_diagonal = _build_block_matrix(
            copies,
            self.width,
            n_columns,
            n_col_blocks * self.width,
            n_col_blocks * n_columns,
        )
        product = self._slab(first_block, n_rows, n_col_blocks).multiply(block_diagonal)
        blocks = (
            callMLlibFunc("getMatrixBlocks", _get_java_matrix(product))
            .toDF("place", "m")
            .withColumn("m", F.unwrap_udt("m"))
        )
        staged = stage(
            blocks.selectExpr(
                f"place._1 + {first_block}L AS block", "m.numRows", "m.values"
            ),
            "projected-blocks",
        )
        _clean_shuffle_dependencies(product)
        return staged


def _build_dense_matrix_struct(
    n_rows: Column, n_columns: int, row_major_values: Column
) -> Column:
    """Build the struct that MLlib uses to serialize a dense matrix."""
    fields = F.struct(
        F.lit(1),
        n_rows,
        F.lit(n_columns),
        F.lit(None),
        F.lit(None),
        row_major_values,
        F.lit(True),
    )
    return fields.cast(MatrixUDT.sqlType().toNullable()).alias("matrix")


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Write (``block``, ``matrix``) rows to Parquet and read them back with ``matrix`` as a ``MatrixUDT``."""
    path = new_scoped_path(blocks.sparkSession, "matrix-blocks")
    blocks.write.options(**BLOCK_FILE_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(
        StructType().add("block", "long").add("matrix", MatrixUDT())
    ).parquet(path)


def _build_block_matrix(
    blocks: DataFrame,
    rows_per_block: int,
    cols_per_block: int,
    n_rows: int,
    n_columns: int,
) -> BlockMatrix:
    """Build a ``BlockMatrix`` from (coordinates, block) rows. Using an RDD would serialize every value through Python."""
    matrix = callMLlibFunc(
        "createBlockMatrix", blocks, rows_per_block, cols_per_block, n_rows, n_columns
    )
    return BlockMatrix(matrix, rows_per_block, cols_per_block)


def _clean_shuffle_dependencies(product: BlockMatrix) -> None:
    _get_java_matrix(product).blocks().cleanShuffleDependencies(True)


def _get_java_matrix(matrix: BlockMatrix) -> JavaObject:
    """Return the underlying Scala matrix, which has more methods. The handle is valid only while ``matrix`` is alive."""
    return matrix._java_matrix_wrapper._java_model
