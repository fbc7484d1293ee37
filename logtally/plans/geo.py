"""Location of player addresses from the IP range table, and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import DEFAULT_ZONE, local_date
from ..operators.graph import kept_rows
from ..operators.iprange import enrich, register_ip2location
from ..operators.prefix import with_previous
from ..sources.logbus import LOGIN_LOG, read_records, read_table
from .decoded import decoded
from .players import payments

ORDER = ["mtime", "ingest_ts", "topic", "kafka_partition", "kafka_offset"]


def enriched_logins(records: DataFrame, ranges: DataFrame) -> DataFrame:
    lg = decoded(records, LOGIN_LOG, "logs.ip", "logs.role_id:bigint", "logs.mtime:int")
    out = enrich(lg, "ip", ranges)
    return out.select("topic", "kafka_partition", "kafka_offset", "ingest_ts", "ip", "role_id", "mtime", "location")


def ip_enrich(spark: SparkSession, base: str) -> DataFrame:
    ranges = read_table(spark, base, "ip_ranges")
    register_ip2location(spark, ranges)
    return enriched_logins(read_records(spark, base), ranges)


def location_mix(records: DataFrame, ranges: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    rows = enriched_logins(records, ranges).filter(F.col("mtime").isNotNull())
    country = F.when(F.col("location").isNotNull(), F.substring_index("location", ",", 1))
    return rows.groupBy(local_date("mtime", zone).alias("mdate"), country.alias("country")).agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("role_id").alias("roles")
    )


def login_location_mix(spark: SparkSession, base: str) -> DataFrame:
    return location_mix(read_records(spark, base), read_table(spark, base, "ip_ranges"))


def revenue_by_country(records: DataFrame, ranges: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    p = payments(records, ("logs.ip", "logs.currency", "logs.mtime:int", "logs.order_no", "logs.amount"))
    p = p.filter(F.col("mtime").isNotNull())
    located = enrich(p, "ip", ranges, keep_parts=True)
    return located.groupBy(local_date("mtime", zone).alias("mdate"), "country", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("revenue")
    )


def pay_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_country(read_records(spark, base), read_table(spark, base, "ip_ranges"))


def country_hops(records: DataFrame, ranges: DataFrame, within: int = 3600) -> DataFrame:
    """Adjacent logins of a role from two different known countries at most ``within`` seconds apart."""
    lg = decoded(records, LOGIN_LOG, "logs.role_id:bigint", "logs.ip", "logs.mtime:int").filter(
        F.col("role_id").isNotNull() & F.col("mtime").isNotNull()
    )
    located = enrich(lg, "ip", ranges, keep_parts=True).select("role_id", "country", *ORDER)
    located = kept_rows(located)
    hour = F.floor(F.col("mtime") / 3600)
    prev = with_previous(located, ["role_id"], ORDER, hour, ["country", "mtime"])
    pairs = prev.select(
        "role_id",
        F.col("prev_country").alias("from_country"),
        F.col("country").alias("to_country"),
        F.col("prev_mtime").alias("from_mtime"),
        F.col("mtime").alias("to_mtime"),
    )
    return pairs.filter(
        F.col("from_country").isNotNull()
        & F.col("to_country").isNotNull()
        & (F.col("from_country") != F.col("to_country"))
        & (F.col("to_mtime") - F.col("from_mtime") <= within)
    )


def login_country_hop(spark: SparkSession, base: str) -> DataFrame:
    return country_hops(read_records(spark, base), read_table(spark, base, "ip_ranges"))
