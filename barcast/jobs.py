"""Job registry: the public functions in `plans` and `streaming` that take `(spark, data_dir)`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barcast.plans import (
    evaluation,
    exploration,
    forecasting,
    indicators,
    ingestion,
    lagging,
    monitoring,
    preparation,
    scoring,
    screening,
    splitting,
    training,
)
from barcast.streaming import accuracy, advancing, intake

MODULES = (
    ingestion,
    indicators,
    exploration,
    lagging,
    screening,
    splitting,
    preparation,
    training,
    forecasting,
    scoring,
    evaluation,
    monitoring,
    intake,
    advancing,
    accuracy,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# The CLI also exposes downstream steps that read the output of an earlier command.
COMMANDS = JOBS | {
    "train_on_csv": training.train_on_csv,
    "evaluate_run": evaluation.evaluate_run,
}
