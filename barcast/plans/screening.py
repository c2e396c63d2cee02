"""Jobs that select features by their correlation with close and validate the selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from barcast.columns import (
    BAR_KEY,
    LAG_PREFIX,
    MEASURE_LAGS,
    MEASURE_COLUMNS,
    TARGET,
    lag_column_names,
)
from barcast.functions import metrics, parsing
from barcast.functions.numeric import all_finite, is_finite_sql
from barcast.functions.times import period_start
from barcast.operators import bar_lines
from barcast.operators.bars import (
    filter_dated_bars,
    get_finite_close_bars,
    build_time_ordered_pairs,
)
from barcast.operators.correlation import (
    CORRELATION_THRESHOLD,
    correlation_matrix,
    exceeds_threshold,
    select_correlated,
    target_correlation,
)
from barcast.operators.joins import join_lookup
from barcast.operators.lags import (
    lag_history_names,
    lag_columns,
    lag_history,
    build_supervised_pairs,
)
from barcast.operators.splits import SEED, hash_uniform
from barcast.operators.ticks import build_event_bars
from barcast.plans.inputs import read_bars_with_measures, read_bars, read_pairs
from barcast.sources.tables import read_table
from barcast.sources.workspace import Workspace, materialize, staged


def screen_lags_by_symbol(
    spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Screen the lag features per symbol, by both signed and absolute correlation."""
    pairs = read_pairs(spark, data_dir, MEASURE_COLUMNS)
    selection_flags = {
        "selected": exceeds_threshold(threshold),
        "selected_absolute": exceeds_threshold(threshold, absolute=True),
    }
    correlations = target_correlation(pairs, TARGET, MEASURE_LAGS, by=["symbol"])
    return correlations.drop("pos").withColumns(selection_flags)


def keep_screened_lags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Lag every numeric measure in the bars and keep the lags above the correlation threshold."""
    bars, measures = read_bars_with_measures(spark, data_dir)
    pairs = Workspace(spark, output).write(
        "pairs", build_time_ordered_pairs(bars, measures)
    )
    return select_correlated(pairs, TARGET, lag_column_names(measures), threshold)


def screen_file_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Screen the lags of all numeric columns separately for each raw CSV file.

    Each line is paired with the previous accepted line. Writes `correlations` and each file's
    `selected_features` in header order.
    """
    workspace = Workspace(spark, output)
    lines = read_table(spark, data_dir, "bar_lines")
    headers = bar_lines.extract_file_headers(lines)
    column_key = ["file_name", "index"]
    parsed = bar_lines.parse_bar_lines(lines, headers).filter("status = 'accepted'")
    fields = parsing.split_fields(col("line_text")).alias("fields")
    with staged(parsed.select("file_name", "line_id", TARGET, fields)) as accepted:
        candidates = materialize(bar_lines.find_numeric_columns(accepted, headers))
        scores = (
            _unpivot_lagged_candidates(accepted, candidates)
            .groupBy(*column_key)
            .agg(count("*").alias("n_rows"), metrics.pearson("lag", TARGET).alias("r"))
        )
        correlations = candidates.join(scores, column_key, "left").select(
            "file_name",
            concat(lit(LAG_PREFIX), "name").alias("feature"),
            (col("index") + 1).alias("pos"),
            zeroifnull("n_rows").alias("n_rows"),
            "r",
            exceeds_threshold(threshold).alias("selected"),
        )
        correlations = workspace.write("correlations", correlations)
    selected = collect_list(when(col("selected"), struct("pos", "feature")))
    features = sort_array(selected)["feature"].alias("features")
    workspace.write(
        "selected_features", correlations.groupBy("file_name").agg(features)
    )
    return correlations


def _unpivot_lagged_candidates(accepted: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per complete pair and candidate column, with close and the column's `lag`."""
    column_indices = candidates.groupBy("file_name").agg(
        expr("sort_array(collect_list(index)) AS index")
    )
    values_expr = (
        "transform(index, place -> try_cast(fields[place] AS double)) AS values"
    )
    df = join_lookup(accepted, column_indices, ["file_name"], "line_id")
    df = df.selectExpr("file_name", "line_id", TARGET, "index", values_expr)
    return (
        lag_columns(df, ["values"], ["line_id"], ["file_name"], like=accepted)
        .filter(
            all_finite(TARGET) & expr(f"forall(lag_values, x -> {is_finite_sql('x')})")
        )
        .selectExpr(
            "file_name", TARGET, "inline(arrays_zip(index, lag_values)) AS (index, lag)"
        )
    )


def screen_event_lags(
    spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Aggregate an event log into price bars and screen their lags against close."""
    cols = ("open", "high", "low", "close", "volume")
    bars = materialize(build_event_bars(read_table(spark, data_dir, "events")))
    pairs = build_supervised_pairs(bars, TARGET, cols, ["date"], ["symbol"])
    correlations = target_correlation(pairs, TARGET, lag_column_names(cols))
    return correlations.drop("pos").withColumn("selected", exceeds_threshold(threshold))


def sampled_lag_screen(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = SEED,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Screen the lags on a deterministic sample of the pairs for a quick initial feature list."""
    pairs = read_pairs(spark, data_dir, MEASURE_COLUMNS)
    sampled_pair = when(
        hash_uniform(BAR_KEY, seed) < fraction, struct(TARGET, *MEASURE_LAGS)
    )
    # Keep unsampled pairs as nulls, which take no space but still count toward the total.
    masked_pairs = materialize(pairs.select(sampled_pair.alias("pair")))
    sample = masked_pairs.filter("pair IS NOT NULL").select("pair.*")
    return target_correlation(sample, TARGET, MEASURE_LAGS).select(
        "feature",
        masked_pairs.select(count("*")).scalar().alias("n_rows"),
        col("n_rows").alias("n_sampled"),
        "r",
        exceeds_threshold(threshold).alias("selected"),
    )


def monthly_screen_stability(
    spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Count the months in which each symbol's lags exceed the correlation threshold."""
    month = period_start("date", "month")
    pairs = read_pairs(spark, data_dir, MEASURE_COLUMNS).withColumn("month", month)
    return (
        target_correlation(pairs, TARGET, MEASURE_LAGS, by=["symbol", "month"])
        .groupBy("symbol", "feature")
        .agg(
            count("r").alias("n_months"),
            count_if(exceeds_threshold(threshold)).alias("n_selected"),
            F.min("r").alias("min_r"),
            F.max("r").alias("max_r"),
        )
    )


def correlation_by_lag_depth(
    spark: SparkSession,
    data_dir: str,
    depth: int = 30,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Compute each symbol's close autocorrelation up to `depth` and flag lags above the threshold."""
    bars = filter_dated_bars(read_bars(spark, data_dir, [TARGET]))
    history = lag_history(bars, TARGET, depth, ["date"], ["symbol"], version="bar_id")
    correlations = target_correlation(
        history, TARGET, lag_history_names(TARGET, depth), by=["symbol"]
    )
    return correlations.selectExpr("symbol", "pos AS depth", "n_rows", "r").withColumn(
        "selected", exceeds_threshold(threshold)
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the lag features to identify redundant ones."""
    return correlation_matrix(
        read_pairs(spark, data_dir, MEASURE_COLUMNS), MEASURE_LAGS
    )


def lag_order_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target leakage caused by lagging close in price order instead of time order."""
    closes = materialize(get_finite_close_bars(read_bars(spark, data_dir, [TARGET])))

    def compute_lag_metrics(suffix: str, order_by: list[str]) -> DataFrame:
        pairs = build_supervised_pairs(
            closes, TARGET, [TARGET], order_by, ["symbol"], keys=["symbol"]
        )
        return pairs.groupBy("symbol").agg(
            count("*").alias("n_rows"),
            metrics.pearson("close", "lag_close").alias(f"r_{suffix}"),
            metrics.rmse("close", "lag_close").alias(f"rmse_{suffix}"),
        )

    by_time = compute_lag_metrics("time", ["date"])
    by_price = compute_lag_metrics("price", [TARGET, "bar_id"])
    joined = by_time.join(by_price.drop("n_rows"), "symbol")
    return joined.select(
        "symbol", "n_rows", "r_time", "r_price", "rmse_time", "rmse_price"
    )
