"""The value network: architecture, tensors and table serialisation.

Inputs are normalised and fed to two heads, one for the gas rate and one for the plunger speed. Each head consists of
an LSTM, a dense layer over its hidden state and the inputs, a stack of residual blocks, and a linear output.
"""

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.schema import INPUT_COLUMNS, OUTCOMES, TABLE_SCHEMAS

NORM_PARAMS = ("gamma", "beta", "mean", "variance")
NON_TRAINABLE_SUFFIXES = ("/mean", "/variance")
REGULARISED_SUFFIXES = ("/kernel", "/recurrent")


@dataclass(frozen=True)
class HeadConfig:
    """Layer sizes for one head, with separate L2 factors for its residual blocks and its other layers."""

    lstm_units: int
    dense_units: int
    n_blocks: int
    block_l2: float = 0.01
    l2: float = 0.01


# The rate head, then the speed head.
DEFAULT_HEADS = (HeadConfig(32, 128, 12), HeadConfig(8, 32, 2, block_l2=0.02))


def get_tensor_shapes(
    heads: tuple[HeadConfig, HeadConfig] = DEFAULT_HEADS,
) -> dict[str, tuple[int, ...]]:
    """Return the shape of every tensor, keyed by name. Kernels have shape (inputs, outputs)."""
    n = len(INPUT_COLUMNS)
    shapes = {f"input/{param}": (n,) for param in NORM_PARAMS}
    for name, head in zip(OUTCOMES, heads):
        h, d = head.lstm_units, head.dense_units
        sublayers = [
            f"block{i:02d}/{suffix}" for i in range(head.n_blocks) for suffix in "ab"
        ]
        kernels = {
            "lstm": (n, 4 * h),
            "dense": (h + n, d),
            **dict.fromkeys(sublayers, (d, d)),
            "out": (d, 1),
        }
        for layer, shape in kernels.items():
            shapes |= {
                f"{name}/{layer}/kernel": shape,
                f"{name}/{layer}/bias": shape[1:],
            }
        shapes[f"{name}/lstm/recurrent"] = (h, 4 * h)
        shapes |= {
            f"{name}/{sublayer}/{param}": (d,)
            for sublayer in sublayers
            for param in NORM_PARAMS
        }
    return shapes


@dataclass(frozen=True, eq=False)
class Network:
    """A complete set of float32 tensors. Its size depends only on ``heads``: 1.8 MB with the defaults."""

    tensors: Mapping[str, np.ndarray]
    heads: tuple[HeadConfig, HeadConfig] = DEFAULT_HEADS

    @classmethod
    def from_table(
        cls, weights_df: DataFrame, heads: tuple[HeadConfig, HeadConfig] = DEFAULT_HEADS
    ) -> "Network":
        """Load a network from the ``tensor_name``, ``dims`` and ``weights`` columns.

        Raises:
            ValueError: if a tensor is missing, duplicated, non-finite or has the wrong shape.
        """
        shapes = get_tensor_shapes(heads)
        required_df = weights_df.filter(F.expr(f"tensor_name IN {tuple(shapes)}"))
        table = required_df.orderBy("tensor_name").limit(len(shapes) + 1).toArrow()
        loaded = {}
        for name, dims, values in zip(
            table["tensor_name"].to_pylist(),
            table["dims"].to_pylist(),
            table["weights"],
        ):
            values = values.values.to_numpy(zero_copy_only=False)
            if name in loaded:
                raise ValueError(f"tensor {name} is given twice")
            if tuple(dims) != shapes[name] or values.size != math.prod(dims):
                raise ValueError(
                    f"tensor {name} has the wrong size: {values.size} in {dims}, not {shapes[name]}"
                )
            if not np.isfinite(values).all():
                raise ValueError(f"tensor {name} is not finite")
            loaded[name] = values.reshape(dims)
        if missing := [name for name in shapes if name not in loaded]:
            raise ValueError(
                f"{len(missing)} tensors are missing, such as {missing[0]}"
            )
        return cls({name: loaded[name] for name in shapes}, heads)

    @classmethod
    def fresh(
        cls, heads: tuple[HeadConfig, HeadConfig] = DEFAULT_HEADS, seed: int = 42
    ) -> "Network":
        """Initialise a network with Glorot-uniform kernels, identity normalisation and unit forget-gate biases."""
        rng, tensors = np.random.default_rng(seed), {}
        for name, shape in get_tensor_shapes(heads).items():
            if name.endswith(REGULARISED_SUFFIXES):
                values = rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
            elif name.endswith("lstm/bias"):
                values = np.repeat([0, 1, 0, 0], shape[0] // 4)
            else:
                values = np.full(shape, name.endswith(("/gamma", "/variance")))
            tensors[name] = values.astype(np.float32)
        return cls(tensors, heads)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per tensor, in the format read by ``from_table``."""
        columns = {
            "tensor_name": list(self.tensors),
            "dims": pa.array(
                [values.shape for values in self.tensors.values()], pa.list_(pa.int32())
            ),
            "weights": [values.ravel() for values in self.tensors.values()],
        }
        return spark.createDataFrame(
            pa.table(columns), TABLE_SCHEMAS["network_weights"]
        )

    def digest(self) -> str:
        """Return the SHA-256 hash of all tensor values."""
        return hashlib.sha256(
            b"".join(values.tobytes() for values in self.tensors.values())
        ).hexdigest()

    @property
    def trainable(self) -> list[str]:
        """Names of the trainable tensors. Normalisation statistics are frozen during training."""
        return [
            name for name in self.tensors if not name.endswith(NON_TRAINABLE_SUFFIXES)
        ]

    def parameters(self) -> np.ndarray:
        """Flatten the trainable tensors into a single vector."""
        return np.concatenate(
            [self.tensors[name].ravel() for name in self.trainable], dtype=np.float64
        )

    def by_tensor(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a vector laid out like ``parameters()`` into views shaped like the trainable tensors."""
        names = self.trainable
        ranges = pairwise(
            accumulate((self.tensors[name].size for name in names), initial=0)
        )
        return {
            name: vector[i:j].reshape(self.tensors[name].shape)
            for name, (i, j) in zip(names, ranges)
        }

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        """Return a copy with the trainable tensors set from a flat parameter vector."""
        return self.with_tensors(self.by_tensor(parameters))

    def with_tensors(self, updates: Mapping[str, np.ndarray]) -> "Network":
        """Return a copy with the given tensors replaced."""
        shaped = {
            name: np.asarray(new, np.float32).reshape(self.tensors[name].shape)
            for name, new in updates.items()
        }
        return replace(self, tensors={**self.tensors, **shaped})

    def l2_factors(self) -> np.ndarray:
        """Return the L2 regularisation factor of each parameter."""
        return np.concatenate(
            [
                np.full(self.tensors[name].size, self._l2_factor(name))
                for name in self.trainable
            ]
        )

    def penalty(self) -> float:
        """Return the L2 penalty added to the training loss."""
        return float(self.l2_factors() @ self.parameters() ** 2)

    def penalised(self, gradient: np.ndarray) -> np.ndarray:
        """Add the L2 penalty gradient to a gradient with respect to ``parameters()``."""
        total = gradient.astype(np.float64)
        for name, tensor_grad in self.by_tensor(total).items():
            if factor := self._l2_factor(name):
                tensor_grad += 2 * factor * self.tensors[name].astype(np.float64)
        return total

    def _l2_factor(self, name: str) -> float:
        if not name.endswith(REGULARISED_SUFFIXES):
            return 0.0
        head = self.heads[OUTCOMES.index(name.partition("/")[0])]
        return head.block_l2 if "/block" in name else head.l2


@dataclass(frozen=True)
class StoredNetwork:
    """A network that tasks load directly from ``table``, a single row with a binary ``tensors`` column."""

    table: DataFrame
    shapes: Mapping[str, tuple[int, ...]]


def pack_tensors(tensors: Mapping[str, np.ndarray]) -> bytes:
    """Serialise all tensors into one contiguous float32 buffer."""
    return np.concatenate(
        [values.ravel() for values in tensors.values()], dtype=np.float32
    ).tobytes()


def unpack_tensors(
    packed: bytes, shapes: Mapping[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Deserialise a buffer produced by ``pack_tensors``."""
    parts = np.split(
        np.frombuffer(packed, np.float32),
        np.cumsum([math.prod(shape) for shape in shapes.values()]),
    )
    return {
        name: values.reshape(shape)
        for (name, shape), values in zip(shapes.items(), parts)
    }
