"""Declared schemas of the raw inputs and of the tables the jobs write.

Inputs are read with these schemas rather than inferred, so a changed or
broken file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DRIVER = "struct<name:string,impact:double,detail:string>"

RAW = {
    "instruments": (
        "symbol string, name string, asset_class string, quote_currency string, "
        "exchange string, role string, listed_on date, delisted_on date"),
    "price_bars": (
        "symbol string, bar_time timestamp_ntz, interval string, open double, high double, "
        "low double, close double, volume double, source string, ingested_at timestamp_ntz"),
    "quote_payloads": (
        "payload_id bigint, symbol string, interval string, requested_at timestamp_ntz, "
        "http_status int, payload string"),
    "series_observations": (
        "series_id string, obs_date date, value string, realtime_start date, "
        "fetched_at timestamp_ntz"),
    "news_articles": (
        "article_id bigint, query string, query_date date, position int, language string, "
        "source_name string, author string, title string, description string, url string, "
        "published_at timestamp_ntz, fetched_at timestamp_ntz"),
    "news_payloads": (
        "payload_id bigint, query string, query_date date, language string, fetched_at timestamp_ntz, "
        "payload string"),
    "event_calendar": (
        "event_id bigint, event_date date, event_time string, event_name string, "
        "event_type string, impact string, description string, source string"),
    "signal_history": (
        "signal_id bigint, symbol string, signal_date date, bias_score double, "
        "direction_probability double, expected_move_pct double, confidence double, "
        "confidence_label string, regime string, regime_probability double, "
        f"bullish_drivers array<{DRIVER}>, bearish_drivers array<{DRIVER}>, "
        "member_probs array<double>, model_version string, actual_return double, "
        "actual_direction boolean, was_correct boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    "signal_updates": (
        "update_id bigint, symbol string, signal_date date, bias_score double, "
        "direction_probability double, expected_move_pct double, confidence double, "
        "confidence_label string, regime string, regime_probability double, "
        f"bullish_drivers array<{DRIVER}>, bearish_drivers array<{DRIVER}>, "
        "member_probs array<double>, model_version string, scored_at timestamp_ntz"),
    "weekly_outlooks": (
        "outlook_id bigint, symbol string, week_start date, daily_forecasts string, "
        "narrative string, risk_events string, created_at timestamp_ntz"),
    "prediction_log": (
        "prediction_id bigint, symbol string, fold int, date date, member_probs array<double>, "
        "direction_prob double, expected_move double, regime_probs array<double>, "
        "regime string, target_direction int, target_return double"),
    "weekly_prediction_log": (
        "prediction_id bigint, symbol string, fold int, date date, member_probs array<double>, "
        "direction_prob double, target_weekly_direction int, target_weekly_return double"),
}

DAILY_SENTIMENT = (
    "date date, total_articles bigint, gold_articles bigint, geopolitical_tension double, "
    "fed_hawkishness double, fed_dovishness double, inflation_scare double, "
    "recession_fear double, banking_stress double, risk_off double, "
    "safe_haven_demand double, commodity_shock double, overall_tone double")

# Fields of one bar-refresh response.
QUOTE_PAYLOAD_JSON = (
    "meta struct<symbol:string, interval:string, currency:string>, "
    "values array<struct<datetime:string, open:string, high:string, low:string, "
    "close:string, volume:string>>, status string, code int, message string")


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
