"""Reference SQL statements by query name (DuckDB dialect, tables as views under their names)."""

from . import bus, decoded, errors

ORACLES: dict[str, str] = {
    "topic_throughput": bus.TOPIC_THROUGHPUT_SQL,
    "duplicate_delivery_report": bus.DUPLICATE_DELIVERY_SQL,
    "dedupe_log_messages": bus.DEDUPE_SQL,
    "error_rollup": errors.ERROR_ROLLUP_SQL,
    "severe_error_filter": errors.SEVERE_ERROR_SQL,
    "error_severity_label": errors.SEVERITY_LABEL_SQL,
    "top_error_summaries": errors.TOP_SUMMARIES_SQL,
    "error_minute_to_hour": errors.MINUTE_TO_HOUR_SQL,
    "error_sliding_5m": errors.SLIDING_5M_SQL,
    "log_decode": decoded.LOG_DECODE_SQL,
}
