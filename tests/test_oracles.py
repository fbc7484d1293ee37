"""Each query with reference SQL must return the same rows as DuckDB over the same tables."""

import glob
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from logtally.plans import bus, decoded, errors
from logtally.plans.oracles import ORACLES

QUERIES = {
    "topic_throughput": bus.topic_throughput,
    "duplicate_delivery_report": bus.duplicate_delivery_report,
    "dedupe_log_messages": bus.dedupe_log_messages,
    "error_rollup": errors.error_rollup,
    "severe_error_filter": errors.severe_error_filter,
    "error_severity_label": errors.error_severity_label,
    "top_error_summaries": errors.top_error_summaries,
    "error_minute_to_hour": errors.error_minute_to_hour,
    "error_sliding_5m": errors.error_sliding_5m,
    "log_decode": decoded.log_decode,
}


def canon(df: pd.DataFrame) -> Counter:
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if v is None or (not isinstance(v, (list, dict)) and pd.api.types.is_scalar(v) and pd.isna(v)):
                vals.append(None)
            elif isinstance(v, float) and v.is_integer():
                vals.append(str(int(v)))
            elif isinstance(v, pd.Timestamp):
                vals.append(v.tz_convert(None).isoformat() if v.tzinfo else v.isoformat())
            else:
                vals.append(str(v))
        out.append(tuple(vals))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in glob.glob(base + "/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    expected = con.sql(ORACLES[name]).df()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = QUERIES[name](spark, base).toPandas()[list(expected.columns)]
    for c in expected.columns:
        if pd.api.types.is_datetime64_any_dtype(expected[c]):
            expected[c] = pd.to_datetime(expected[c], utc=True)
            got[c] = pd.to_datetime(got[c]).dt.tz_localize("UTC")
    assert canon(got) == canon(expected)
