"""Fine-tune stored networks with a few exact, full-batch Adam steps."""

from collections.abc import Mapping
from dataclasses import replace
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from barcast.ml.catalog import Forecaster
from barcast.ml.epochs import DEFAULT_SETTINGS, error_sums
from barcast.ml.network import BLOCK_ROWS, Adam, Network
from barcast.ml.shards import Shard, Shards


def fine_tune(
    examples_df: DataFrame, models: Mapping[str, Forecaster], n_steps: int, lr: float
) -> tuple[dict[str, Forecaster], list[dict]]:
    """Fine-tune each model that has training examples, using one Spark job per step for all models.

    Returns each model at its lowest validation loss (or its last step if it has no validation
    rows), and a history of `loss` and `val_loss` by `model_name` and `step`, starting at step 0.
    """
    matched_df = examples_df.filter(col("model_name").isin(*models))
    counts = (
        matched_df.groupBy("model_name")
        .agg(F.count("*"), bool_or("is_training"))
        .collect()
    )
    n_rows = {
        name: count for name, count, has_training in sorted(counts) if has_training
    }
    if not n_rows:
        return {}, []
    networks = {name: models[name].network for name in n_rows}
    optimizers = {name: Adam.fresh(network) for name, network in networks.items()}
    best_models, best_losses, history = {}, {}, []

    n_shards = {
        name: DEFAULT_SETTINGS.count_shards(count) for name, count in n_rows.items()
    }
    with Shards(matched_df, n_shards) as shards:
        for step in range(n_steps + 1):
            for name, sums in shards.reduce(
                networks, _aggregate_shard, _Sums.merge
            ).items():
                network, loss = networks[name], sums.train_error / sums.n_train
                val_loss = sums.val_error / sums.n_val if sums.n_val else None
                history.append(
                    dict(model_name=name, step=step, loss=loss, val_loss=val_loss)
                )
                if step == 0 or val_loss is None or val_loss < best_losses[name]:
                    best_models[name], best_losses[name] = (
                        replace(models[name], network=network),
                        val_loss,
                    )
                networks[name] = network.with_parameters(network.parameters.copy())
                optimizers[name].step(
                    networks[name].parameters, sums.gradient / sums.n_train, lr
                )
    return best_models, history


class _Sums(NamedTuple):
    """Row counts, summed squared errors, and the gradient of the summed training error."""

    n_train: int
    train_error: float
    n_val: int
    val_error: float
    gradient: np.ndarray

    def merge(self, other: "_Sums") -> "_Sums":
        return _Sums(*map(add, self, other))


def _aggregate_shard(network: Network, shard: Shard) -> _Sums:
    block_grads = network.with_parameters(np.empty_like(network.parameters))
    gradient = np.zeros_like(network.parameters)
    train_error = 0.0
    for start in range(0, len(shard.train), BLOCK_ROWS):
        block = shard.train[start : start + BLOCK_ROWS]
        train_error += len(block) * network.backpropagate(
            block[:, 1:], block[:, 0], block_grads
        )
        gradient += len(block) * block_grads.parameters
    _, val_error, _ = error_sums(network.predict, shard.val).tolist()
    return _Sums(len(shard.train), train_error, len(shard.val), val_error, gradient)
