"""Queries paired with the names of their reference SQL statements."""

from wickline.queries import (
    audits,
    boards,
    indicators,
    landing,
    layers,
    modelling,
    monitoring,
    signals,
    streams,
)

QUERY_SQL_CASES = [
    (landing.decode_candle_pages, "decode_candle_pages"),
    (landing.candle_history_scan, "candle_history_scan"),
    (landing.decode_cap_series, "decode_cap_series"),
    (landing.decode_market_snapshots, "decode_market_snapshots"),
    (landing.rejected_responses, "rejected_responses"),
    (landing.hourly_cap_grid, "hourly_cap_grid"),
    (landing.common_range_report, "common_range_report"),
    (landing.ingest_raw_layer, "ingest_raw_layer"),
    (landing.asset_lake_build, "asset_lake_build"),
    (landing.candles_from_trades, "candles_from_trades"),
    (landing.trades_with_market_cap, "trades_with_market_cap"),
    (layers.clean_candles, "clean_candles"),
    (layers.validate_clean_layer, "validate_clean_layer"),
    (layers.feature_table, "feature_table"),
    (layers.gated_feature_publish, "gated_feature_publish"),
    (layers.daily_refresh, "daily_refresh"),
    (layers.quarantine_bad_candles, "quarantine_bad_candles"),
    (layers.expire_old_candles, "expire_old_candles"),
    (layers.upsert_clean_layer, "upsert_clean_layer"),
    (layers.incremental_feature_refresh, "incremental_feature_refresh"),
    (indicators.candle_rollups, "candle_rollups"),
    (indicators.forward_filled_prices, "forward_filled_prices"),
    (indicators.moving_averages, "moving_averages"),
    (indicators.clock_time_indicators, "clock_time_indicators"),
    (indicators.trade_indicators, "trade_indicators"),
    (indicators.features_from_trades, "features_from_trades"),
    (audits.raw_layer_summary, "raw_layer_summary"),
    (audits.null_profile, "null_profile"),
    (audits.placeholder_counts, "placeholder_counts"),
    (audits.schema_profile, "schema_profile"),
    (audits.candle_revisions, "candle_revisions"),
    (audits.coverage_gaps, "coverage_gaps"),
    (audits.refetch_requests, "refetch_requests"),
    (audits.asset_codes, "asset_codes"),
    (audits.first_candles_per_asset, "first_candles_per_asset"),
    (audits.asset_quality_report, "asset_quality_report"),
    (audits.registry_coverage, "registry_coverage"),
    (modelling.training_rows, "training_rows"),
    (modelling.walk_forward_folds, "walk_forward_folds"),
    (modelling.target_summary, "target_summary"),
    (modelling.serving_inputs, "serving_inputs"),
    (modelling.persistence_baseline, "persistence_baseline"),
    (monitoring.export_predictions_csv, "export_predictions_csv"),
    (monitoring.export_metrics, "export_metrics"),
    (monitoring.metrics_by_asset, "metrics_by_asset"),
    (monitoring.fold_metric_summary, "fold_metric_summary"),
    (monitoring.model_version_comparison, "model_version_comparison"),
    (monitoring.direction_hit_rate, "direction_hit_rate"),
    (monitoring.daily_error_trend, "daily_error_trend"),
    (signals.latest_per_asset, "latest_per_asset"),
    (signals.normalized_trend, "normalized_trend"),
    (signals.signal_history, "signal_history"),
    (signals.asset_history_lookup, "asset_history_lookup"),
    (signals.features_at_request_time, "features_at_request_time"),
    (boards.market_board, "market_board"),
    (boards.feed_status, "feed_status"),
    (boards.board_search, "board_search"),
    (boards.board_rank_changes, "board_rank_changes"),
    (boards.board_from_candles, "board_from_candles"),
    (boards.daily_top_market_cap, "daily_top_market_cap"),
    (streams.stream_candle_pages, "named_page_candles"),
    (streams.stream_clean_candles, "clean_candles"),
    (streams.stream_features, "frozen_features"),
    (streams.stream_load_monitor, "load_quality"),
    (streams.stream_trade_candles, "candles_from_trades"),
    (streams.stream_market_board, "latest_quote_board"),
]
