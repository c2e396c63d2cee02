"""Match logged forecasts to actual bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when

from barcast.columns import BAR_KEY
from barcast.functions.numeric import all_finite
from barcast.functions.times import epoch_micros
from barcast.operators.bars import filter_dated_bars, get_finite_close_bars
from barcast.operators.revisions import latest
from barcast.operators.series import Series


def join_forecasts_to_actuals(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each model's latest forecast of a bar to that bar's latest close, where both are finite.

    Both sides are deduplicated first, so a bar matches at most one forecast per model.
    """
    latest_forecasts = latest(
        filter_dated_bars(forecasts), ["model_name", *BAR_KEY], "forecast_id"
    )
    actuals = get_finite_close_bars(bars).select(*BAR_KEY, "close")
    matched = latest_forecasts.filter(all_finite("predicted")).join(
        actuals, list(BAR_KEY)
    )
    return matched.selectExpr(
        "model_name",
        *BAR_KEY,
        "predicted",
        "close",
        "abs(predicted - close) AS abs_error",
    )


def match_first_bar_within(
    forecasts: DataFrame, bars: DataFrame, seconds: int
) -> DataFrame:
    """Return the matching `bar` (id and close) with the lowest id for each `forecast_id`.

    A version of the bar matches if it was received between the forecast's issue time and `seconds`
    later. A range join would pair every forecast of a bar with every version of it. Instead, time
    is bucketed into blocks of that length: the range is then the end of one block plus the start
    of the next, and each part is a running minimum (van Herk, 1992).
    """
    bar_events = bars.selectExpr(
        *BAR_KEY,
        "received_at AS time",
        "bar_id AS id",
        "struct(bar_id, close) AS delivery",
    )
    forecast_events = forecasts.selectExpr(
        *BAR_KEY, "issued_at AS time", "forecast_id AS id"
    )
    block_micros = seconds * 1_000_000
    direction = col("direction")
    is_forecast = col("delivery").isNull()
    block_offset = pmod(epoch_micros("time"), block_micros)
    # Scan each block in both directions. For the forward scan, shift forecasts one block later.
    shift = when(is_forecast & (direction == 1), block_micros).otherwise(0)
    events = (
        bar_events.unionByName(forecast_events, allowMissingColumns=True)
        .withColumn("direction", explode(lit([-1, 1])))
        .withColumns(
            {
                "block": epoch_micros("time") - block_offset + shift,
                "offset": direction * block_offset,
                "is_forecast": is_forecast,
            }
        )
    )
    blocks = Series(
        events, ["offset", "is_forecast", "id"], [*BAR_KEY, "block", "direction"]
    )
    return (
        blocks.running_min("bar", col("delivery"))
        .filter("is_forecast")
        .groupBy(col("id").alias("forecast_id"))
        .agg(F.min("bar").alias("bar"))
    )
