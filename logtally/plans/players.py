"""Player-side reports over ban, login and payment records.

Each query declares exactly the fields it reads; a record is decodable (and so
counted) according to those declarations.  Joins between record kinds are
equi-joins on ``role_id`` (plus a time bucket for interval joins), never
nested loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import DEFAULT_ZONE, INT_MAX, local_date, local_epoch
from ..operators.graph import connected_components, kept_rows
from ..operators.prefix import carry_forward, with_previous
from ..sources.logbus import BAN_LOG, LOGIN_LOG, PAY_LOG, read_records, read_table
from .decoded import decoded

BAN_SERVER = ("headers.app_id:int", "logs.role_id:bigint", "logs.server_id:int", "logs.ban_key", "logs.mtime:int")
BAN_DEVICE = ("headers.app_id:int", "logs.role_id:bigint", "logs.device_id", "logs.ban_key", "logs.mtime:int")
LOGIN_SERVER = ("headers.app_id:int", "logs.role_id:bigint", "logs.server_id:int", "logs.result", "logs.mtime:int")
LOGIN_LATENCY = ("headers.app_id:int", "logs.role_id:bigint", "logs.result", "logs.latency_ms:int", "logs.mtime:int")
LOGIN_DEVICE = ("headers.app_id:int", "logs.role_id:bigint", "logs.server_id:int", "logs.device_id", "logs.result",
                "logs.mtime:int")
LOGIN_IP = ("headers.app_id:int", "logs.role_id:bigint", "logs.ip", "logs.device_id", "logs.latency_ms:int",
            "logs.mtime:int")
PAY_SERVER = ("headers.app_id:int", "logs.server_id:int", "logs.order_no", "logs.currency", "logs.amount")

DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
ORDER = ["mtime", "ingest_ts", "topic", "kafka_partition", "kafka_offset"]


def bans(records: DataFrame, specs=BAN_SERVER) -> DataFrame:
    return decoded(records, BAN_LOG, *specs)


def logins(records: DataFrame, specs=LOGIN_SERVER) -> DataFrame:
    return decoded(records, LOGIN_LOG, *specs)


# -- ban reports -------------------------------------------------------------------------


def bans_per_server(records: DataFrame, servers: DataFrame) -> DataFrame:
    b = bans(records).filter(F.col("app_id").isNotNull() & F.col("server_id").isNotNull())
    per = b.groupBy("app_id", "server_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("ban_key").alias("bans"),
        F.count_distinct("role_id").alias("roles"),
    )
    s = servers.select("server_key", "app_id", "server_id", "server_name", "zone")
    return per.join(s, ["app_id", "server_id"], "inner").select(
        "server_key", "server_name", "zone", "records", "bans", "roles"
    )


def ban_with_server(spark: SparkSession, base: str) -> DataFrame:
    return bans_per_server(read_records(spark, base), read_table(spark, base, "game_servers"))


def banned_roles_with_login(records: DataFrame) -> DataFrame:
    b = bans(records).filter(F.col("role_id").isNotNull()).groupBy("role_id").agg(F.count(F.lit(1)).alias("bans"))
    ok = logins(records).filter(F.col("result") == "ok").select("role_id").distinct()
    return b.join(ok, "role_id", "left_semi")


def banned_roles_seen_login(spark: SparkSession, base: str) -> DataFrame:
    return banned_roles_with_login(read_records(spark, base))


def bans_after_logins(records: DataFrame, span: int = 1800) -> DataFrame:
    """Every (login, ban) of the same role with login.mtime <= ban.mtime <= login.mtime + span.

    Both sides carry a time bucket of ``span`` seconds; a ban looks in its own
    bucket and the one before, so the join is on (role_id, bucket) and each
    pair is found exactly once.
    """
    lg = logins(records).filter(F.col("role_id").isNotNull() & F.col("mtime").isNotNull()).select(
        "role_id", F.col("mtime").alias("login_mtime"), F.col("result").alias("login_result"),
        F.floor(F.col("mtime") / span).alias("bucket"),
    )
    bn = bans(records).filter(F.col("role_id").isNotNull() & F.col("mtime").isNotNull()).select(
        "role_id", F.col("mtime").alias("ban_mtime"), "ban_key",
        F.explode(F.array(F.floor(F.col("mtime") / span), F.floor(F.col("mtime") / span) - 1)).alias("bucket"),
    )
    pairs = lg.join(bn, ["role_id", "bucket"], "inner").filter(
        (F.col("login_mtime") <= F.col("ban_mtime")) & (F.col("ban_mtime") <= F.col("login_mtime") + span)
    )
    return pairs.select("role_id", "login_mtime", "login_result", "ban_mtime", "ban_key")


def login_then_ban(spark: SparkSession, base: str) -> DataFrame:
    return bans_after_logins(read_records(spark, base))


def banned_roles_daily(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    b = bans(records).filter(F.col("mtime").isNotNull() & F.col("ban_key").isNotNull())
    return b.groupBy(local_date("mtime", zone).alias("mdate"), "app_id").agg(
        F.count(F.lit(1)).alias("ban_records"), F.count_distinct("role_id").alias("banned_roles")
    )


def distinct_banned_roles_daily(spark: SparkSession, base: str) -> DataFrame:
    return banned_roles_daily(read_records(spark, base))


def top_devices(records: DataFrame, n: int = 5, zone: str = DEFAULT_ZONE) -> DataFrame:
    b = bans(records, BAN_DEVICE).filter(
        F.col("mtime").isNotNull() & F.col("ban_key").isNotNull() & F.col("device_id").isNotNull() & (F.col("device_id") != "")
    )
    counts = b.groupBy(local_date("mtime", zone).alias("mdate"), "device_id").agg(F.count(F.lit(1)).alias("bans"))
    rn = F.row_number().over(Window.partitionBy("mdate").orderBy(F.col("bans").desc(), F.col("device_id").asc()))
    return counts.withColumn("rn", rn.cast("int")).filter(F.col("rn") <= n).select("mdate", "rn", "device_id", "bans")


def top_banned_devices(spark: SparkSession, base: str) -> DataFrame:
    return top_devices(read_records(spark, base))


def role_sets(records: DataFrame) -> DataFrame:
    """Banned roles versus logged-in roles: membership of each role in both sets."""
    b = bans(records, BAN_DEVICE).filter(F.col("role_id").isNotNull()).select("role_id").distinct().withColumn("b", F.lit(True))
    lg = logins(records, LOGIN_LATENCY).filter(F.col("role_id").isNotNull()).select("role_id").distinct().withColumn("l", F.lit(True))
    both = b.join(lg, "role_id", "full")
    return both.select(
        "role_id", F.coalesce("b", F.lit(False)).alias("in_bans"), F.coalesce("l", F.lit(False)).alias("in_logins")
    )


def ban_login_role_sets(spark: SparkSession, base: str) -> DataFrame:
    return role_sets(read_records(spark, base))


# -- login reports -----------------------------------------------------------------------


def hour_profile(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    lg = logins(records, LOGIN_LATENCY).filter(F.col("mtime").isNotNull())
    local = local_epoch("mtime", zone)
    days = F.floor(local / 86400)
    weekday = (F.pmod(days + 3, F.lit(7)) + 1).cast("int")  # 1970-01-01 was a Thursday
    hour = F.floor(F.pmod(local, F.lit(86400)) / 3600).cast("int")
    return lg.groupBy("app_id", weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(F.col("result").isNotNull() & (F.col("result") != "ok")).alias("failed"),
        F.avg("latency_ms").alias("avg_latency"),
    )


def login_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    return hour_profile(read_records(spark, base))


def device_maps(records: DataFrame) -> DataFrame:
    lg = logins(records, LOGIN_DEVICE).filter(F.col("role_id").isNotNull())
    has_dev = F.col("device_id").isNotNull() & (F.col("device_id") != "")
    per_dev = lg.filter(has_dev).groupBy("role_id", "device_id").agg(F.count(F.lit(1)).alias("n"))
    devices = per_dev.groupBy("role_id").agg(F.map_from_entries(F.collect_list(F.struct("device_id", "n"))).alias("devices"))
    per_role = lg.groupBy("role_id").agg(
        F.count(F.lit(1)).alias("logins"), F.array_sort(F.collect_set("server_id")).alias("servers")
    )
    out = per_role.join(devices, "role_id", "left")
    devmap = F.coalesce(F.col("devices"), F.create_map().cast("map<string,bigint>"))
    return out.select("role_id", "logins", F.size(devmap).alias("n_devices"), devmap.alias("devices"), "servers")


def role_device_map(spark: SparkSession, base: str) -> DataFrame:
    return device_maps(read_records(spark, base))


def gap_sessions(events: DataFrame, key: str, gap: int = 1800) -> DataFrame:
    """Sessions per key: a row starts a session when it is first or ``gap`` seconds after the previous.

    Rows are collapsed to one per (key, second) before the window, with the
    distinct servers of that second kept as a small set.
    """
    per_second = events.groupBy(key, "mtime").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("server_id").alias("srv")
    )
    w = Window.partitionBy(key).orderBy("mtime")
    delta = F.col("mtime").cast("bigint") - F.lag("mtime").over(w)
    flagged = per_second.withColumn("_new", F.when(delta.isNull() | (delta >= gap), 1).otherwise(0))
    sess = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spread = sess.select(key, "_sid", "mtime", "n", F.posexplode_outer("srv").alias("_pos", "server"))
    first_of_second = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return spread.groupBy(key, "_sid").agg(
        F.min("mtime").alias("session_start"),
        F.least(F.max("mtime").cast("bigint") + gap, F.lit(INT_MAX)).cast("int").alias("session_end"),
        F.sum(F.when(first_of_second, F.col("n")).otherwise(0)).cast("bigint").alias("logins"),
        F.count_distinct("server").alias("servers"),
    ).drop("_sid")


def sessions(records: DataFrame, gap: int = 1800) -> DataFrame:
    lg = logins(records, LOGIN_DEVICE).filter(F.col("role_id").isNotNull() & F.col("mtime").isNotNull())
    return gap_sessions(lg, "role_id", gap).select("role_id", "session_start", "session_end", "logins", "servers")


def login_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions(read_records(spark, base))


def fail_streak_bans(records: DataFrame, streak: int = 3, within: int = 3600) -> DataFrame:
    """Bans whose role's last ``streak`` logins at or before the ban all failed, the latest within ``within`` s.

    Each login learns whether it closes a run of ``streak`` failures from
    bucketed previous-row lags; logins and bans then form one time line per
    role, and each ban takes the state of the newest login at or before it by a
    bucketed carry-forward.  Both steps split a role's history into hours, so a
    very active role is not one task.
    """
    lg = logins(records, LOGIN_DEVICE).filter(F.col("role_id").isNotNull() & F.col("mtime").isNotNull())
    bn = decoded(records, BAN_LOG, "logs.role_id:bigint", "logs.ban_key", "logs.mtime:int").filter(
        F.col("ban_key").isNotNull() & F.col("role_id").isNotNull() & F.col("mtime").isNotNull()
    )
    hour = F.floor(F.col("mtime") / 3600)
    steps = lg.select("role_id", *ORDER, F.coalesce(F.col("result") == "fail", F.lit(False)).alias("f0"))
    # Every lag below reads these few columns again, not the log table.
    steps = kept_rows(steps)
    for k in range(1, streak):
        # f{k} = the failure flag k logins back: the previous row's f{k-1}.
        steps = with_previous(steps, ["role_id"], ORDER, hour, [f"f{k - 1}"]).withColumnRenamed(f"prev_f{k - 1}", f"f{k}")
    run = F.lit(True)
    for k in range(streak):
        run = run & F.coalesce(F.col(f"f{k}"), F.lit(False))
    login_rows = steps.select(
        "role_id", "mtime", F.lit(0).alias("_kind"), *ORDER[1:],
        F.lit(None).cast("string").alias("ban_key"),
        F.struct(F.col("mtime").alias("m"), run.alias("run")).alias("_state"),
    )
    ban_rows = bn.select(
        "role_id", "mtime", F.lit(1).alias("_kind"), *ORDER[1:], "ban_key",
        F.lit(None).cast("struct<m:int,run:boolean>").alias("_state"),
    )
    line = kept_rows(login_rows.unionByName(ban_rows))
    order = ["mtime", "_kind", *ORDER[1:]]
    with_last = carry_forward(line, ["role_id"], order, hour, "_state", "_last")
    hit = with_last.filter(
        (F.col("_kind") == 1) & F.col("_last.run") & (F.col("_last.m") >= F.col("mtime") - within)
    )
    return hit.select("role_id", F.col("mtime").alias("ban_mtime"), "ban_key", F.col("_last.m").alias("last_fail_mtime"))


def login_fail_then_ban(spark: SparkSession, base: str) -> DataFrame:
    return fail_streak_bans(read_records(spark, base))


def device_rings(records: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
    """Roles linked through shared devices (ban and login records), as connected components."""
    specs = ("logs.role_id:bigint", "logs.device_id")
    edges = (
        decoded(records, BAN_LOG, *specs)
        .unionByName(decoded(records, LOGIN_LOG, *specs))
        .filter(F.col("role_id").isNotNull() & F.col("device_id").isNotNull() & (F.col("device_id") != ""))
        .select("role_id", "device_id")
        .distinct()
    )
    comp = connected_components(edges, "role_id", "device_id", checkpoint_dir=checkpoint_dir)
    sizes = comp.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size")).filter("ring_size > 1")
    return comp.join(sizes, "ring_id").select("role_id", "ring_id", "ring_size")


def linked_account_rings(spark: SparkSession, base: str) -> DataFrame:
    return device_rings(read_records(spark, base))


def distinct_ips(records: DataFrame, zone: str = DEFAULT_ZONE, lg_k: int = 12) -> DataFrame:
    """Logins (exact) and distinct addresses (HLL sketch, about 1.6% error at lg_k=12) per app and day."""
    lg = logins(records, LOGIN_IP).filter(F.col("mtime").isNotNull())
    agg = lg.groupBy("app_id", local_date("mtime", zone).alias("mdate")).agg(
        F.count(F.lit(1)).alias("logins"), F.hll_sketch_agg("ip", lg_k).alias("_sk")
    )
    return agg.select("app_id", "mdate", "logins", F.hll_sketch_estimate("_sk").cast("bigint").alias("approx_ips"))


def approx_distinct_ips_per_app(spark: SparkSession, base: str) -> DataFrame:
    return distinct_ips(read_records(spark, base))


def latency_quantiles(records: DataFrame, zone: str = DEFAULT_ZONE, accuracy: int = 10000) -> DataFrame:
    lg = logins(records, LOGIN_IP).filter(F.col("mtime").isNotNull() & F.col("latency_ms").isNotNull())
    agg = lg.groupBy("app_id", local_date("mtime", zone).alias("mdate")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "app_id", "mdate", "n", *[F.col("_q")[i].cast("int").alias(c) for i, c in enumerate(["p50", "p95", "p99"])]
    )


def approx_login_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return latency_quantiles(read_records(spark, base))


# -- payments ----------------------------------------------------------------------------


def amount_of(text: F.Column) -> F.Column:
    """A JSON number or a string holding a decimal number, as DECIMAL(18,2); NULL otherwise."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("decimal(18,2)"))


def one_per_order(rows: DataFrame) -> DataFrame:
    """One row per non-NULL order number (copies carry the same content); NULL orders stay per record."""
    with_order = rows.filter(F.col("order_no").isNotNull()).dropDuplicates(["order_no"])
    return with_order.unionByName(rows.filter(F.col("order_no").isNull()))


def payments(records: DataFrame, specs=PAY_SERVER) -> DataFrame:
    p = decoded(records, PAY_LOG, *specs).withColumn("amount", amount_of(F.col("amount")))
    p = p.filter(F.col("amount").isNotNull()).withColumn("currency", F.upper("currency"))
    return one_per_order(p)


def server_payment_stats(records: DataFrame, min_payments: int = 10) -> DataFrame:
    agg = payments(records).groupBy("app_id", "server_id", "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(18,2)").alias("total"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.stddev_samp("amount").cast("double").alias("stddev_amount"),
    )
    return agg.filter(F.col("payments") >= min_payments)


def payment_stats_by_server(spark: SparkSession, base: str) -> DataFrame:
    return server_payment_stats(read_records(spark, base))


def log2_floor(x: F.Column) -> F.Column:
    """floor(log2(x)) for x > 0, corrected so exact powers of two land in their own bucket."""
    b = F.floor(F.log2(x.cast("double")))
    b = F.when(F.pow(F.lit(2.0), b + 1) <= x.cast("double"), b + 1).otherwise(b)
    b = F.when(F.pow(F.lit(2.0), b) > x.cast("double"), b - 1).otherwise(b)
    return F.when(x > 0, b.cast("int"))


def amount_buckets(records: DataFrame) -> DataFrame:
    p = payments(records, ("logs.order_no", "logs.currency", "logs.amount"))
    per = p.groupBy("currency", log2_floor(F.col("amount")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("total")
    )
    cur = F.sum("payments").over(Window.partitionBy("currency"))
    share = F.round(F.col("payments").cast("decimal(20,0)") / cur.cast("decimal(20,0)"), 4).cast("double")
    return per.select(
        "currency", "bucket", F.pow(F.lit(2.0), F.col("bucket")).alias("bucket_lo"), "payments", "total",
        share.alias("share"),
    )


def payment_amount_buckets(spark: SparkSession, base: str) -> DataFrame:
    return amount_buckets(read_records(spark, base))


def median_amounts(records: DataFrame) -> DataFrame:
    """Exact median per server and currency; ``median`` keeps a value->count map, so memory follows distinct amounts."""
    return payments(records).groupBy("app_id", "server_id", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.median("amount").cast("double").alias("median_amount")
    )


def payment_median_by_server(spark: SparkSession, base: str) -> DataFrame:
    return median_amounts(read_records(spark, base))
