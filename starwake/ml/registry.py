"""Model registry: a table with one row per network version, named ``<label>`` or ``<label>_YYYYMMDD``."""

import re
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from starwake import schemas
from starwake.ml.network import NetworkWeights, Network
from starwake.ml.scaling import Scaler
from starwake.rules import FEATURES
from starwake.session import create_small_dataframe
from starwake.sources.tables import Snapshot


class ModelNotFoundError(LookupError):
    """Raised when a requested model is not in the registry."""


def version_name(label: str, day: date) -> str:
    """Return the name of the model version saved on ``day``."""
    return f"{label}_{day:%Y%m%d}"


class Registry:
    """Read-only access to a table of saved networks. Names are loaded eagerly and weights on demand."""

    def __init__(self, models_df: DataFrame):
        self._saved = models_df
        self._names = sorted(
            name for (name,) in models_df.select("model_name").collect()
        )

    def versions(self, label: str) -> list[str]:
        """List a label's model names: the unversioned one first, then dated versions from oldest to newest."""
        return [
            name
            for name in self._names
            if re.fullmatch(rf"{re.escape(label)}(_[0-9]{{8}})?", name)
        ]

    def latest(self, label: str, on: date | None = None) -> str:
        """Return the latest dated version's name, as of ``on`` if given, falling back to the unversioned model."""
        versions = [
            name
            for name in self.versions(label)
            if on is None or name <= version_name(label, on)
        ]
        if not versions:
            raise ModelNotFoundError(
                f"no {label} model has been saved" + (f" by {on}" if on else "")
            )
        return versions[-1]

    def load_all(self, names: Sequence[str]) -> list[Network]:
        """Load the named networks, each with its own scaler."""
        if missing := set(names) - set(self._names):
            raise ModelNotFoundError(
                f"no model has been saved as {', '.join(sorted(missing))}"
            )
        rows = {
            row.model_name: row
            for row in self._saved.filter(col("model_name").isin(list(names))).collect()
        }
        return [_network_from_row(rows[name]) for name in names]

    def load(self, name: str) -> Network:
        """Load one network and its scaler."""
        return self.load_all([name])[0]

    def load_latest(self, label: str) -> Network:
        """Load the latest network for a label, which is the one used in production."""
        return self.load(self.latest(label))


def _network_from_row(row: Row) -> Network:
    spreads = tuple(
        high - low for low, high in zip(row.feature_min, row.feature_max, strict=True)
    )
    hidden_weights = np.reshape(row.hidden_weights, (len(FEATURES), -1))
    layers = NetworkWeights(
        hidden_weights,
        np.array(row.hidden_bias),
        np.array(row.output_weights),
        row.output_bias,
    )
    return Network(Scaler(FEATURES, tuple(row.feature_min), spreads), layers)


def save_network(table: Snapshot, network: Network, *names: str) -> None:
    """Upsert a network and its scaler under all of ``names`` in a single write, preserving other versions."""
    scaler, layers = network.scaler, network.layers
    arrays = (
        np.array(scaler.offsets),
        np.add(scaler.offsets, scaler.spreads),
        layers.hidden_weights.ravel(),
        layers.hidden_bias,
        layers.output_weights,
    )
    values = (*(array.tolist() for array in arrays), layers.output_bias)
    updates_df = create_small_dataframe(
        table.spark, [(name, *values) for name in names], schemas.SAVED_MODELS
    )
    table.publish(
        table.read()
        .filter(~col("model_name").isin(*names))
        .unionByName(updates_df)
        .hint("rebalance")
    )
