"""Building blocks for reference SQL (DuckDB dialect) that restates the decoding rules.

The reference statements are independent restatements of what a query
returns, written with DuckDB's JSON functions; tests compare each Spark query
with its statement over the same tables.
"""

from __future__ import annotations

INT_RANGE = {"int": "INTEGER", "bigint": "BIGINT"}


def _int_check(path: str, typ: str) -> tuple[str, str]:
    """SQL for (is_bad, typed_value) of an integer field under the decoding rules."""
    t = f"json_type(v, '{path}')"
    s = f"json_extract_string(v, '{path}')"
    cast = f"TRY_CAST(trim({s}) AS {INT_RANGE[typ]})"
    ok_num = f"({t} IN ('BIGINT', 'UBIGINT', 'HUGEINT') AND {cast} IS NOT NULL)"
    ok_str = f"({t} = 'VARCHAR' AND regexp_matches({s}, '^\\s*[+-]?[0-9]+\\s*$') AND {cast} IS NOT NULL)"
    bad = f"NOT ({t} IS NULL OR {t} = 'NULL' OR {ok_num} OR {ok_str})"
    value = f"CASE WHEN {ok_num} OR {ok_str} THEN {cast} END"
    return bad, value


def decoded_cte(log_name: str, specs: list[tuple[str, str, str]], name: str = "dec") -> str:
    """``name AS (...)``: decodable records of one log name with declared fields.

    ``specs`` holds (json path, output column, type) with type int, bigint or string.
    """
    bads, cols = [], []
    for path, col, typ in specs:
        if typ == "string":
            cols.append(f"json_extract_string(v, '{path}') AS {col}")
        else:
            bad, value = _int_check(path, typ)
            bads.append(bad)
            cols.append(f"{value} AS {col}")
    bad_any = " OR ".join(bads) if bads else "FALSE"
    part_ok = (
        "json_type(v) = 'OBJECT' AND coalesce(json_type(v, '$.headers'), 'OBJECT') IN ('OBJECT', 'NULL') "
        "AND coalesce(json_type(v, '$.logs'), 'OBJECT') IN ('OBJECT', 'NULL')"
    )
    return (
        f"{name}_src AS (SELECT topic, kafka_partition, kafka_offset, msg_key, ingest_ts, value AS v FROM log_messages "
        f"WHERE (topic LIKE '%.{log_name}' OR topic = '{log_name}') AND value IS NOT NULL AND trim(value, ' \t\n\r') <> '' "
        f"AND json_valid(value)), "
        f"{name} AS (SELECT topic, kafka_partition, kafka_offset, msg_key, ingest_ts, {', '.join(cols)} FROM {name}_src "
        f"WHERE {part_ok} AND NOT ({bad_any}))"
    )


def local_date_sql(epoch: str) -> str:
    return f"strftime(make_timestamp((CAST({epoch} AS BIGINT) + 28800) * 1000000), '%Y-%m-%d')"


def window_sql(epoch: str, size: int) -> str:
    return f"(({epoch}) - ((({epoch}) % {size}) + {size}) % {size})"
