"""Small input tables covering the data skew and data quality issues that the jobs must handle.

All rows, including the malformed CSV lines, are synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from itertools import pairwise

from barcast.columns import MEASURE_COLUMNS, PRICE_LAGS
from barcast.sources.tables import EPOCH_METRICS

# One symbol is a hot key; the others have few rows, constant prices or unusual names.
BAR_COUNTS_BY_SYMBOL = {
    "HOT": 700,
    "hot": 90,
    "HOT ": 40,
    'A, "B"/Ø&': 150,
    "FLAT": 80,
    "": 7,
    "ONE": 1,
}
GAPS = [timedelta(minutes=5)] * 30 + [
    timedelta(microseconds=1),
    timedelta(seconds=599, microseconds=999_999),
    timedelta(minutes=10),
    timedelta(days=9),
]
DELAYS = [timedelta(minutes=5)] * 12 + [
    timedelta(hours=1),
    timedelta(hours=3),
    timedelta(days=45),
]
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)

BAD_FIELDS = ("", " 7 ", *"NaN nan inf 1d 0x1p3 1e3 +.5 5. 1.2.3 - 1_0".split())
BAD_DATES = (
    "",
    "2023-02-30 10:00:00",
    "2023-03-01",
    "2023-03-01 24:00:00",
    "2023-03-01T10:00:00",
    "2023-03-12 02:30:00",
    "2023-03-01 00:10:00+05:30",
    "2023-03-01 23:50:00-00:45",
    "2023-03-01 10:00:00+02:60",
    "2023-03-01 10:00:00Z",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bars = _bars(rng)
    candles = [{**bar, "candle_id": bar["bar_id"]} for bar in _bars(rng)]
    layers, ranges = _generate_networks(rng)
    tables = {
        "bars": bars,
        "candles": _with_duplicates(rng, candles),
        "ticks": _with_duplicates(rng, _generate_ticks(rng)),
        "events": _with_duplicates(rng, _generate_events(rng)),
        "bar_lines": _generate_lines(rng, bars),
        "forecasts": _with_duplicates(rng, _generate_forecasts(rng, bars)),
        "epoch_logs": _with_duplicates(rng, _generate_logs(rng)),
        "scaled_rows": _generate_scaled_rows(rng),
        "model_layers": layers,
        "scaler_ranges": ranges,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_missing(
    rng: random.Random, value: float, probability: float
) -> float | None:
    return rng.choice(MISSING_VALUES) if rng.random() < probability else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a few rows, and repeat one row until it makes up about a third of the table."""
    return rows + rng.sample(rows, 20) + [rng.choice(rows)] * (len(rows) // 2)


def _bars(rng: random.Random) -> list[dict]:
    def make_bar(symbol: str, date: datetime, price: float) -> dict:
        spread = 0 if symbol == "FLAT" else 0.05
        values = {name: price + spread * rng.randint(-9, 9) for name in MEASURE_COLUMNS}
        values["close"] = price
        if symbol != "FLAT" and rng.random() < 0.01:
            values[rng.choice(MEASURE_COLUMNS[:4])] = 0.0
        return {
            "symbol": symbol,
            "date": None if rng.random() < 0.01 else date,
            "volume": rng.choice([0, 2**40, -1, None, *range(100, 130)]),
            "received_at": date + rng.choice(DELAYS),
            **{
                name: _maybe_missing(rng, value, 0.004)
                for name, value in values.items()
            },
        }

    rows = []
    for symbol_index, (symbol, n_bars) in enumerate(BAR_COUNTS_BY_SYMBOL.items()):
        date, price = datetime(2023, 3, 12, 1), 100.0 * (symbol_index + 1) + 0.1
        for bar_index in range(n_bars):
            date += rng.choice(GAPS)
            price += 0 if symbol == "FLAT" else 0.25 * rng.randint(-3, 3)
            n_versions = (
                500
                if (symbol, bar_index) == ("hot", 30)
                else rng.choice([1] * 12 + [2, 3])
            )
            rows += [make_bar(symbol, date, price) for _ in range(n_versions)]
    # IDs mostly follow arrival order, with a few out of order.
    rows.sort(
        key=lambda row: row["received_at"]
        + timedelta(minutes=rng.choice([0] * 30 + [-90]))
    )
    return [{**row, "bar_id": 3 * i - 50} for i, row in enumerate(rows)]


def _generate_ticks(rng: random.Random) -> list[dict]:
    def make_tick(tick_id: int) -> dict:
        ts = datetime(2023, 3, 12, 1) + timedelta(seconds=30 * rng.randrange(400))
        delay = rng.choice([1] * 20 + [600, 600.000001, 90_000, -90_000])
        return {
            "tick_id": tick_id,
            "symbol": rng.choice(["HOT", "HOT", "hot", "A, B"]),
            "ts": None if rng.random() < 0.02 else ts,
            "price": _maybe_missing(rng, 0.05 * rng.randint(-2, 60), 0.03),
            "quantity": rng.choice([None, -5, 0, 2**40, 10, 20]),
            "received_at": ts + timedelta(seconds=delay),
        }

    return [make_tick(tick_id) for tick_id in range(600)]


def _generate_events(rng: random.Random) -> list[dict]:
    def make_event() -> dict:
        ts = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(3000))
        value = rng.choice([rng.randint(-9000, 9000) / 200] * 30 + [1e9, 0.095, -0.125])
        return {
            "event_id": rng.randint(-50, 400),
            "ts": None if rng.random() < 0.25 else ts,
            "event_type": rng.choice(["view"] * 8 + ["View", None]),
            "value": _maybe_missing(rng, value, 0.05),
        }

    return [make_event() for _ in range(800)]


def _generate_lines(rng: random.Random, bars: list[dict]) -> list[dict]:
    headers = [
        ["date", *MEASURE_COLUMNS, "volume"],
        [
            " Volume",
            "remark ",
            *(name.upper() for name in reversed(MEASURE_COLUMNS)),
            "Date",
            "close",
        ],
        ["close", "", "date"],
        ["close", "volume"],
        [""],
    ]

    def make_line(header: list[str]) -> str | None:
        bar = rng.choice(bars)
        fields = {
            name: f"{bar[name]}"
            for name in MEASURE_COLUMNS
            if bar[name] not in MISSING_VALUES
        }
        fields["date"] = f"{bar['received_at']:%Y-%m-%d %H:%M:%S}"
        fields["volume"] = rng.choice(
            ["12"] * 20 + ["", "+3", "1.0", str(2**63 - 1), str(2**63)]
        )
        if rng.random() < 0.15:
            fields[rng.choice(MEASURE_COLUMNS)] = rng.choice(BAD_FIELDS)
        if rng.random() < 0.15:
            fields["date"] = rng.choice(BAD_DATES)
        text = ",".join(fields.get(name.strip().lower(), "") for name in header)
        malformed_lines = [
            None,
            "",
            "  ",
            text[:20],
            text + text,
            ",".join(header),
            "9" * 30_000 + "ñ",
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.1 else text

    rows = []
    for file_index, header in enumerate(headers):
        lines = [
            ",".join(header) or None,
            *(make_line(header) for _ in range(60 if file_index else 400)),
        ]
        rows += [
            {"file_name": f"{file_index}.csv", "symbol": "S", "line_text": text}
            for text in lines
        ]
    rows.append(
        {"file_name": "header only.csv", "symbol": "S", "line_text": "date,close"}
    )
    return [{**row, "line_id": line_id} for line_id, row in enumerate(rows)]


def _generate_forecasts(rng: random.Random, bars: list[dict]) -> list[dict]:
    def make_forecast(forecast_id: int, bar: dict) -> dict:
        lead_seconds = rng.choice([300, 300, 300, 0, -1, 3600, 3600.000001, 9000])
        return {
            "forecast_id": forecast_id,
            "model_name": rng.choice(["a", "a", "A", "b"]),
            "symbol": rng.choice([bar["symbol"]] * 20 + ["UNKNOWN"]),
            "date": bar["date"],
            "predicted": _maybe_missing(rng, 100 + 0.25 * rng.randrange(40), 0.03),
            "issued_at": bar["received_at"] - timedelta(seconds=lead_seconds),
        }

    return [make_forecast(forecast_id, rng.choice(bars)) for forecast_id in range(900)]


def _generate_logs(rng: random.Random) -> list[dict]:
    def make_log_entry(log_id: int) -> dict:
        run_id = rng.randrange(12)
        missing_rate = 0.15 if run_id else 1
        return {
            "log_id": log_id,
            "run_id": run_id,
            "layout": ["8-4", "8-4 ", None][run_id % 3],
            "epoch": rng.randint(1, 9),
            **{
                name: _maybe_missing(rng, rng.randint(1, 4) / 10, missing_rate)
                for name in EPOCH_METRICS
            },
        }

    return [make_log_entry(log_id) for log_id in range(200)]


def _generate_scaled_rows(rng: random.Random) -> list[dict]:
    def make_row(row_id: int) -> dict:
        features = [
            _maybe_missing(rng, rng.uniform(-0.1, 1.1), 0.003) for _ in PRICE_LAGS
        ]
        model_name = rng.choice(["main"] * 8 + ["other", "other", "Main"])
        return {
            "row_id": row_id,
            "model_name": model_name,
            "split": rng.choice(
                ["train", "val", "test"] * 6 + [None, "Test", "test ", ""]
            ),
            "features": rng.choice(
                [features] * 30 + [None, [], features[:5], features * 9]
            ),
            "label": _maybe_missing(
                rng, 0.3 if model_name == "other" else rng.random(), 0.03
            ),
        }

    return [make_row(row_id) for row_id in range(800)]


def _generate_networks(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def sample_weights(count: int) -> list[float]:
        return [rng.uniform(-0.5, 0.6) for _ in range(count)]

    layers, ranges = [], []
    for name, widths in {
        "main": (23, 6, 4, 1),
        "other": (23, 1),
        "unused": (23, 2, 1),
    }.items():
        for layer, (n_in, n_out) in enumerate(pairwise(widths), start=1):
            params = {
                "weights": [sample_weights(n_out) for _ in range(n_in)],
                "bias": sample_weights(n_out),
            }
            activation = "relu" if n_out > 1 else "linear"
            layers.append(
                {"model_name": name, "layer": layer, "activation": activation, **params}
            )
        for pos, feature in enumerate(
            ["close", *rng.sample(PRICE_LAGS, len(PRICE_LAGS))]
        ):
            low = 90.1 + pos
            high = low if pos == 3 or (name, pos) == ("other", 0) else 400.1
            bounds = {"min_value": low, "max_value": high}
            ranges.append(
                {"model_name": name, "pos": pos, "feature": feature, **bounds}
            )
    return layers, ranges
