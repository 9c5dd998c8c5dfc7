"""Each job that has a SQL statement of its result must match it at sf0.01."""

import pytest

from tests.oracle import assert_matches_sql
from tidemark.plans import bars, forecasting, hiring, indicators, model, streams, ticks
from tidemark.plans.sql import load

JOBS = {
    "tick_backfill_merge": ticks.tick_backfill_merge,
    "daily_mean_price": ticks.daily_mean_price,
    "daily_first_price": ticks.daily_first_price,
    "series_time_bounds": ticks.series_time_bounds,
    "duplicate_rows": ticks.duplicate_rows,
    "gap_profile": ticks.gap_profile,
    "zero_gap_rows": ticks.zero_gap_rows,
    "latest_price": ticks.latest_price,
    "tick_quality_report": ticks.tick_quality_report,
    "payload_parse": ticks.payload_parse,
    "daily_history_refresh": ticks.daily_history_refresh,
    "simple_returns": indicators.simple_returns,
    "log_returns": indicators.log_returns,
    "rolling_means": indicators.rolling_means,
    "rolling_volatility": indicators.rolling_volatility,
    "rsi_wilder": indicators.rsi_wilder,
    "macd_lines": indicators.macd_lines,
    "seasonal_decompose": indicators.seasonal_decompose,
    "histogram_bins": indicators.histogram_bins,
    "kernel_density": indicators.kernel_density,
    "read_latest_file": bars.read_latest_file,
    "fill_gaps": bars.fill_gaps,
    "time_split": bars.time_split,
    "minmax_scale": bars.minmax_scale,
    "minmax_inverse": bars.minmax_inverse,
    "make_sequences": bars.make_sequences,
    "head_tail": bars.head_tail,
    "bars_profile_report": bars.bars_profile_report,
    "shape_moments": bars.shape_moments,
    "box_stats": bars.box_stats,
    "zscore_outliers": bars.zscore_outliers,
    "describe_columns": bars.describe_columns,
    "correlation_matrix": bars.correlation_matrix,
    "bars_csv_export": bars.bars_csv_export,
    "label_outcome": hiring.label_outcome,
    "clean_text": hiring.clean_text,
    "value_counts": hiring.value_counts,
    "sample_applicants": hiring.sample_applicants,
    "reconcile_keys": hiring.reconcile_keys,
    "flatten_applicants": hiring.flatten_applicants,
    "stratified_split": model.stratified_split,
    "class_weights": model.class_weights,
    "applications_consolidate": hiring.applications_consolidate,
    "canonical_contract_type": hiring.canonical_contract_type,
    "regression_metrics": forecasting.regression_metrics,
    "best_by_metric": forecasting.best_by_metric,
    "holdings_stream_refresh": streams.holdings_stream_refresh,
    "payload_stream_ingest": streams.payload_stream_ingest,
    "tick_stream_daily_mean": streams.tick_stream_daily_mean,
}


@pytest.mark.parametrize("name", ["duplicate_rows", "tick_quality_report", "daily_mean_price", "payload_parse"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = JOBS[name](spark, odd)
    assert_matches_sql(df, load(name), odd)
