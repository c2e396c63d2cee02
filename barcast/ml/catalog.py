"""Persistence for networks and their scalers.

A saved version is a directory with the tables `model_layers` and `scaler_ranges`, laid out like an
input directory. Each save writes a new subdirectory and commits by publishing a marker that points
to it. Readers therefore never see a partial write, and earlier versions remain loadable.
Any scoring job can read the output of any training job.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from barcast import config
from barcast.ml.network import Layer, Network
from barcast.operators.reduction import as_arrays, as_matrix
from barcast.operators.scaling import ColumnRange, Scaler
from barcast.runtime import run_concurrently, ship_package
from barcast.sources.files import Location
from barcast.sources.tables import (
    SCHEMAS,
    SchemaError,
    arrow_table,
    read_table,
    table_path,
)
from barcast.sources.workspace import write_table

DEFAULT_MODEL_NAME = "main"
LAYERS, RANGES = "model_layers", "scaler_ranges"
_SAVE_MARKERS_DIR = "_saves"

# Estimated layer size: weights and biases, plus fixed overhead for scaler ranges and objects.
_LAYER_BYTES_SQL = "8L * (array_size(weights) + 1) * array_size(bias) + 8192"


@dataclass(frozen=True)
class Forecaster:
    """A network and its scaler, which lists the target first, then the features in input order."""

    network: Network
    scaler: Scaler = ()

    @classmethod
    def from_parts(cls, parts: pa.Table) -> "Forecaster":
        """Deserialize one model from its rows of `Catalog.parts` and validate the shapes."""
        rows = parts.filter(pc.is_valid(parts["layer"])).sort_by("layer")
        if rows["layer"].to_pylist() != list(range(1, max(len(rows), 1) + 1)):
            raise ValueError(
                f"the layers of {parts['model_name'][0]} do not count up from 1"
            )
        network = Network.from_layers(
            list(map(_read_layer, rows["weights"], rows["bias"], rows["activation"]))
        )
        if "pos" not in parts.column_names:
            return cls(network)
        ranges = (
            parts.filter(pc.is_valid(parts["pos"]))
            .sort_by("pos")
            .select(ColumnRange._fields)
        )
        if ranges["pos"].to_pylist() != list(range(network.widths[0] + 1)):
            raise ValueError(
                f"the ranges of {parts['model_name'][0]} do not match its inputs"
            )
        return cls(network, tuple(ColumnRange(**row) for row in ranges.to_pylist()))

    @property
    def features(self) -> list[str]:
        return [col_range.feature for col_range in self.scaler[1:]]

    def places_in(self, columns: Sequence[str]) -> list[int]:
        """Return the index of each model feature in `columns`."""
        if missing := [feature for feature in self.features if feature not in columns]:
            raise SchemaError(f"the network needs the features {missing}")
        return [columns.index(feature) for feature in self.features]

    def forecast(self, values: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        """Predict in original units from unscaled `values` with the given `columns`."""
        mins = np.array([col_range.min_value for col_range in self.scaler], dtype=float)
        widths = np.array([col_range.width for col_range in self.scaler], dtype=float)
        inputs = (values[:, self.places_in(columns)] - mins[1:]) / widths[1:]
        return self.network.predict(inputs) * widths[0] + mins[0]


def _read_layer(
    weights: pa.ListScalar, bias: pa.ListScalar, activation: pa.Scalar
) -> Layer:
    lengths = pc.unique(pc.list_value_length(weights.values)).to_pylist()
    if len(lengths) != 1:
        raise ValueError("the weights of a layer do not form a matrix")
    return Layer(
        as_matrix(weights.values, *lengths), bias.values.to_numpy(), activation.as_py()
    )


def to_layer_rows(model_name: str, network: Network) -> pa.Table:
    """Serialize a network to rows of the `model_layers` table."""
    layers = network.layers
    offsets = np.cumsum([0, *network.widths[:-1]], dtype=np.int32)
    weights = pa.concat_arrays([as_arrays(layer.weights) for layer in layers])
    return pa.table(
        {
            "model_name": [model_name] * len(layers),
            "layer": np.arange(1, len(layers) + 1, dtype=np.int32),
            "activation": network.activations,
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "bias": pa.concat_arrays([as_arrays(layer.bias[None]) for layer in layers]),
        }
    )


@contextmanager
def new_save(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory for both tables, and commit it as the current version on success."""
    root = Location(spark, path)
    version = f"save-{uuid.uuid4().hex}"
    yield (root / version).path
    (root / _SAVE_MARKERS_DIR).publish(
        f"{len((root / _SAVE_MARKERS_DIR).names()):010d}", version.encode()
    )


def resolve_version_dir(spark: SparkSession, path: str, back: int = 0) -> str:
    """Return the directory of the current version, or of the one `back` versions earlier.

    Falls back to `path` if there is no such version, as with an unversioned input directory.
    """
    root = Location(spark, path)
    markers = (root / _SAVE_MARKERS_DIR).names()
    if back >= len(markers):
        return path
    return (
        root / (root / _SAVE_MARKERS_DIR / markers[-1 - back]).read_bytes().decode()
    ).path


def save_model(
    spark: SparkSession, model: Forecaster, path: str, name: str = DEFAULT_MODEL_NAME
) -> None:
    """Save a single model as a new version at `path`, superseding the previous version."""
    ranges = ({"model_name": name, **col_range._asdict()} for col_range in model.scaler)
    tables = {
        RANGES: arrow_table(ranges, SCHEMAS[RANGES]),
        LAYERS: to_layer_rows(name, model.network),
    }
    with new_save(spark, path) as version_dir:
        for table, rows in tables.items():
            Location(spark, table_path(version_dir, table)).write_table(rows)


def load_model(
    spark: SparkSession, path: str, name: str = DEFAULT_MODEL_NAME
) -> Forecaster:
    """Load one model by name. Memory use depends on its architecture, not on the catalog size."""
    parts = Catalog.read(spark, path).parts.filter(col("model_name") == name).toArrow()
    if not len(parts):
        raise LookupError(f"no network named {name!r} is stored in {path}")
    return Forecaster.from_parts(parts)


@dataclass(frozen=True)
class Catalog:
    """A collection of stored models. Without `ranges`, they work in scaled units only."""

    layers: DataFrame
    ranges: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, with_ranges: bool = True
    ) -> "Catalog":
        version_dir = resolve_version_dir(spark, path)
        ranges_df = read_table(spark, version_dir, RANGES) if with_ranges else None
        return cls(read_table(spark, version_dir, LAYERS), ranges_df)

    def write(self, path: str) -> None:
        """Write the models as a new version at `path`, superseding the previous version."""
        spark = self.layers.sparkSession
        with new_save(spark, path) as version_dir:
            run_concurrently(
                spark,
                lambda: write_table(self.layers, table_path(version_dir, LAYERS)),
                lambda: write_table(self.ranges, table_path(version_dir, RANGES)),
            )

    @property
    def parts(self) -> DataFrame:
        """The union of layers and ranges, so that a single shuffle or job fetches both."""
        if self.ranges is None:
            return self.layers
        return self.layers.unionByName(self.ranges, allowMissingColumns=True)

    @cached_property
    def fits_broadcast(self) -> bool:
        n_bytes = self.layers.selectExpr(f"sum({_LAYER_BYTES_SQL})").first()[0]
        return (n_bytes or 0) <= config.get_broadcast_threshold(
            self.layers.sparkSession
        )

    def load(self, names: Sequence[str] | None = None) -> dict[str, Forecaster]:
        """Collect the named models, or all models if they fit within the broadcast threshold."""
        if names is None and not self.fits_broadcast:
            raise ValueError(
                "the catalog is too large to load at once; use `in_groups`"
            )
        parts_df = (
            self.parts
            if names is None
            else self.parts.filter(col("model_name").isin(*names))
        )
        parts = parts_df.toArrow()
        stored_names = pc.unique(
            parts["model_name"].filter(pc.is_valid(parts["layer"]))
        ).to_pylist()
        return {
            name: Forecaster.from_parts(
                parts.filter(pc.equal(parts["model_name"], name))
            )
            for name in sorted(stored_names)
        }

    def in_groups(self) -> Iterator[dict[str, Forecaster]]:
        """Yield all models in batches sized to the broadcast threshold."""
        max_bytes = config.get_broadcast_threshold(self.layers.sparkSession)
        sizes_df = self.layers.groupBy("model_name").agg(
            expr(f"sum({_LAYER_BYTES_SQL})")
        )
        names, batch_bytes = [], 0
        for name, n_bytes in sizes_df.toLocalIterator():
            if names and batch_bytes + n_bytes > max_bytes:
                yield self.load(names)
                names, batch_bytes = [], 0
            names.append(name)
            batch_bytes += n_bytes
        if names:
            yield self.load(names)

    def units(self) -> DataFrame:
        """Validate each model on an executor and return one row per unit, with its weights."""
        ship_package(self.layers.sparkSession)
        schema = (
            "model_name string, layer int, unit int, activation string, bias double, "
            "weights array<double>, n_parameters bigint, target_min double, target_max double"
        )
        return self.parts.groupBy("model_name").applyInArrow(_units, schema)


def _units(parts: pa.Table) -> pa.Table:
    model = Forecaster.from_parts(parts)
    tables = []
    for layer_number, (weights, bias, activation) in enumerate(
        model.network.layers, start=1
    ):
        metadata = {
            "model_name": parts["model_name"][0],
            "layer": pa.scalar(layer_number, pa.int32()),
            "activation": activation,
            "n_parameters": len(model.network.parameters),
            "target_min": model.scaler[0].min_value,
            "target_max": model.scaler[0].max_value,
        }
        units = np.arange(1, len(bias) + 1, dtype=np.int32)
        unit_cols = {"unit": units, "bias": bias, "weights": as_arrays(weights.T)}
        tables.append(
            pa.table(
                unit_cols
                | {key: pa.repeat(metadata[key], len(bias)) for key in metadata}
            )
        )
    return pa.concat_tables(tables)
