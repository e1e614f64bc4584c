"""User, order and login analytics: retention, streaks, tiers, sessions and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators import streaks
from kestrel.operators.running import Running, keyed_running

MONEY = "decimal(16,2)"
MONEY_SUM = "decimal(38,2)"

# Links times saves of the friends that one task matches.
MATCHES = 1 << 21

# Membership tiers: lower bound of cumulative spend and the tier's name, in rising order.
SPEND_TIERS = [
    (0, "regular"),
    (10000, "bronze"),
    (30000, "silver"),
    (50000, "gold"),
    (80000, "platinum"),
    (100000, "diamond"),
]


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC (the session zone)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def consecutive_order_users(orders: DataFrame, days: int = 3) -> DataFrame:
    """Users with orders on ``days`` consecutive calendar days."""
    runs = streaks.date_runs(orders.select("user_id", "create_date"), ["user_id"], "create_date")
    return runs.where(F.col("days") >= days).select("user_id").distinct()


def spend_tier(total: Column, tiers=SPEND_TIERS) -> Column:
    expr = F.lit("")
    for bound, name in tiers:
        expr = F.when(total >= bound, F.lit(name)).otherwise(expr)
    return F.when(total.isNull() | (total < 0), F.lit("")).otherwise(expr)


def cumulative_spend_tier(orders: DataFrame) -> DataFrame:
    """Spend to date per user and order date, and the tier that spend reaches."""
    daily = orders.groupBy("user_id", "create_date").agg(F.sum("total_amount").alias("_day"))
    w = Window.partitionBy("user_id").orderBy("create_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("sum_so_far", F.sum("_day").over(w).cast(MONEY_SUM))
    return running.select("user_id", "create_date", "sum_so_far", spend_tier(F.col("sum_so_far")).alias("tier"))


def next_day_retention(orders: DataFrame) -> DataFrame:
    """Share of users who ordered again the day after their first order, as 'xx.x%'."""
    first = orders.groupBy("user_id").agg(F.min("create_date").alias("_first"))
    again = orders.select("user_id", F.date_sub("create_date", 1).alias("_first")).distinct()
    flagged = first.join(again.withColumn("_back", F.lit(1)), ["user_id", "_first"], "left")
    counts = flagged.agg(
        F.count(F.col("_back")).alias("retained_users"),
        F.count(F.lit(1)).alias("all_users"),
    )
    pct = F.round(F.col("retained_users").cast("decimal(38,6)") * 100 / F.col("all_users"), 1)
    return counts.select(
        "retained_users", "all_users",
        F.concat(pct.cast("decimal(38,1)").cast("string"), F.lit("%")).alias("percentage"),
    )


def daily_new_users(logins: DataFrame) -> DataFrame:
    """Users counted on the UTC date of their first login."""
    first = logins.groupBy("user_id").agg(F.min("login_ts").alias("_first"))
    return first.groupBy(utc_date("_first").alias("login_date")).agg(F.count(F.lit(1)).alias("new_users"))


def user_year_profile(logins: DataFrame, orders: DataFrame, year: int = 2021) -> DataFrame:
    """First login date, login counts and the year's orders and spend, per user."""
    start, end = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    ld = utc_date("login_ts")
    lg = logins.groupBy("user_id").agg(
        F.min(ld).alias("first_login_date"),
        F.count(F.lit(1)).alias("login_count"),
        F.count(F.when(ld.between(start, end), F.lit(1))).alias("login_count_year"),
    )
    od = orders.where(F.col("create_date").between(start, end)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count_year"),
        F.sum("total_amount").cast(MONEY_SUM).alias("order_amount_year"),
    )
    return lg.join(od, "user_id")


def first_order_immediate_rate(delivery: DataFrame) -> DataFrame:
    """Share of first-day deliveries wanted on the order date, rounded half up (2 dp)."""
    first = delivery.groupBy("user_id").agg(F.min("order_date").alias("order_date"))
    rows = delivery.join(first, ["user_id", "order_date"])
    agg = rows.agg(
        F.sum(F.when(F.col("custom_date") == F.col("order_date"), F.lit(1)).otherwise(F.lit(0))).alias("_imm"),
        F.count(F.lit(1)).alias("_all"),
    )
    return agg.select(
        F.round(F.col("_imm").cast("decimal(38,6)") / F.col("_all"), 2).cast(MONEY).alias("rate")
    )


def friend_recommendations(friends: DataFrame, favors: DataFrame) -> DataFrame:
    """Products saved by a user's friends that the user has not saved.

    Matching is on (user, product) as two columns. De-duplicating the links and saves first
    keeps the one-hop join from multiplying repeated rows.

    A friend with many links and many saves meets each with each. The saves of such a friend are dealt into
    parts, and the number of tasks follows the number of matches, so that none holds many times ``MATCHES``.
    """
    links = friends.select(F.col("user1_id").alias("user_id"), F.col("user2_id").alias("friend_id")).distinct()
    saved = favors.select("user_id", "sku_id").distinct()
    by_friend = saved.withColumnRenamed("user_id", "friend_id")
    met = links.groupBy("friend_id").agg(F.count("*").alias("_links")).join(
        by_friend.groupBy("friend_id").agg(F.count("*").alias("_saves")), "friend_id"
    ).select("friend_id", (F.col("_links") * F.col("_saves")).alias("_matches"))
    tasks = (met.agg(F.sum("_matches")).first()[0] or 0) // MATCHES + 1
    parts = met.where(F.col("_matches") > MATCHES).select("friend_id", F.ceil(F.col("_matches") / MATCHES).cast("int").alias("_parts"))
    n = F.coalesce("_parts", F.lit(1))
    dealt_links = links.join(parts, "friend_id", "left").select("user_id", "friend_id", F.explode(F.sequence(F.lit(0), n - 1)).alias("_part"))
    dealt_saves = by_friend.join(parts, "friend_id", "left").select("friend_id", "sku_id", F.pmod(F.xxhash64("sku_id"), n).cast("int").alias("_part"))
    key = ["friend_id", "_part"]
    matches = dealt_links.repartition(tasks, *key).join(dealt_saves.repartition(tasks, *key), key)
    by_friends = matches.select("user_id", "sku_id").repartition(tasks, "user_id", "sku_id").distinct()
    return by_friends.join(saved, ["user_id", "sku_id"], "left_anti")


def login_days(logins: DataFrame) -> DataFrame:
    return logins.select("user_id", utc_date("login_ts").alias("login_date")).distinct()


def login_streak_ranges(logins: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive login days per user of at least ``min_days``."""
    runs = streaks.date_runs(login_days(logins), ["user_id"], "login_date")
    return runs.where(F.col("days") >= min_days)


def daily_spend_by_gender(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Daily spend with a column per gender; a gender without orders that day shows 0."""
    joined = orders.join(users.select("user_id", "gender"), "user_id")

    def part(g: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("gender") == g, F.col("total_amount"))), F.lit(0)
        ).cast(MONEY_SUM).alias(g)

    return joined.groupBy("create_date").agg(part("male"), part("female"))


def trailing_sales(orders: DataFrame, days: int = 3) -> DataFrame:
    """Trailing ``days``-day order total per order date and its mean over days with orders.

    The window runs over the daily table, one row per calendar day, so its single ordered
    partition is bounded by the calendar, not by the number of orders.
    """
    daily = orders.groupBy("create_date").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("_day"))
    w = Window.orderBy(F.unix_date("create_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "create_date",
        F.sum("_day").over(w).cast(MONEY_SUM).alias("sum_3d"),
        (F.sum("_day").over(w).cast("double") / F.count(F.lit(1)).over(w)).alias("avg_3d"),
    )


def bought_all_but_none(orders: DataFrame, detail: DataFrame, required: list[int],
                        excluded: list[int]) -> DataFrame:
    """Users who bought every required product and none of the excluded ones."""
    lines = detail.where(F.col("sku_id").isin(*required, *excluded)).select("order_id", "sku_id")
    per_user = lines.join(orders.select("order_id", "user_id"), "order_id").select("user_id", "sku_id").distinct()
    g = per_user.groupBy("user_id").agg(
        F.count(F.when(F.col("sku_id").isin(*required), F.lit(1))).alias("_req"),
        F.count(F.when(F.col("sku_id").isin(*excluded), F.lit(1))).alias("_exc"),
    )
    return g.where((F.col("_req") == len(set(required))) & (F.col("_exc") == 0)).select("user_id")


def orders_on_recent_days(orders: DataFrame, n: int = 3) -> DataFrame:
    """Every order placed on each user's ``n`` most recent order dates.

    Dates are ranked over the distinct (user, date) table, which a calendar bounds per user;
    the orders then join back on (user, date).
    """
    days = orders.select("user_id", "create_date").distinct()
    w = Window.partitionBy("user_id").orderBy(F.desc("create_date"))
    recent = days.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    return orders.join(recent, ["user_id", "create_date"]).select("order_id", "user_id", "create_date")


def longest_login_gap(logins: DataFrame, as_of: str = "2022-07-01") -> DataFrame:
    """Largest day gap between a user's logins, the last one measured up to ``as_of``."""
    days = login_days(logins)
    w = Window.partitionBy("user_id").orderBy("login_date")
    nxt = F.coalesce(F.lead("login_date").over(w), F.lit(as_of).cast("date"))
    gaps = days.select("user_id", F.datediff(nxt, F.col("login_date")).alias("gap"))
    return gaps.groupBy("user_id").agg(F.max("gap").cast("int").alias("max_gap"))


def concurrent_logins(logins: DataFrame) -> DataFrame:
    """Users who logged in from another IP while an earlier session was still open.

    Session a is open at time t when a.login <= t < a.logout (no logout: never closes). A
    login b qualifies when sessions of other IPs are open at b.login, that is when the number
    of open sessions of the user minus those of b's own IP is positive. Both counts are
    running sums of +1 (login) and -1 (logout) events in time, computed per user and per
    (user, IP) with hot-key-safe bucketing, so no pairs of sessions are ever formed.
    """
    s = (
        logins.select("user_id", strip_ws("ip_address").alias("ip"), "login_ts", "logout_ts")
        .where(F.col("ip").isNotNull())
        .select(
            "user_id", "ip",
            F.unix_micros("login_ts").alias("t_in"),
            F.unix_micros("logout_ts").alias("t_out"),
        )
    )
    opens = F.col("t_out").isNull() | (F.col("t_out") > F.col("t_in"))  # other sessions are logins only
    events = s.select("user_id", "ip", F.col("t_in").alias("t"), opens.cast("int").alias("d"), F.lit(True).alias("q")).unionByName(
        s.where(F.col("t_out") > F.col("t_in")).select(
            "user_id", "ip", F.col("t_out").alias("t"), F.lit(-1).alias("d"), F.lit(False).alias("q")
        )
    )
    day = F.floor(F.col("t") / F.lit(86_400_000_000))
    per_user = keyed_running(events, ["user_id"], "t", [Running("open_all", "sum", F.col("d"))],
                             bucket=day, frame="range")
    per_ip = keyed_running(per_user, ["user_id", "ip"], "t", [Running("open_ip", "sum", F.col("d"))],
                           bucket=day, frame="range")
    return per_ip.where(F.col("q") & (F.col("open_all") - F.col("open_ip") > 0)).select("user_id").distinct()


def streak_users(logins: DataFrame, start: str, end: str, n: int = 7) -> DataFrame:
    """Users with ``n`` consecutive login days inside [start, end].

    Any run of n days in the period contains one of the anchor days start+n-1, start+2n-1,
    ..., so only users who logged in on an anchor day are examined (a semi-join).
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = login_days(logins).where(F.col("login_date").between(s, e))
    spark = logins.sparkSession
    anchors = spark.sql(
        f"SELECT explode(sequence(date_add(DATE'{start}', {n - 1}), DATE'{end}', INTERVAL {n} DAY)) AS login_date"
    )
    candidates = days.join(F.broadcast(anchors), "login_date", "left_semi").select("user_id").distinct()
    runs = streaks.date_runs(days.join(candidates, "user_id", "left_semi"), ["user_id"], "login_date")
    return runs.where(F.col("days") >= n).select("user_id").distinct()


def attendance_runs(attendance: DataFrame) -> DataFrame:
    """Runs of attended days from daily flags: ``user_id, start_date, end_date, days``."""
    runs = streaks.flagged_runs(attendance, ["user_id"], "login_date", "flag")
    return runs.select(
        "user_id",
        F.col("run_first").alias("start_date"),
        F.col("run_last").alias("end_date"),
        F.col("run_length").cast("int").alias("days"),
    )


def longest_attendance_streak(attendance: DataFrame) -> DataFrame:
    """Each user's longest runs of attended days, all of them on a tie."""
    return streaks.longest_runs(attendance_runs(attendance), ["user_id"], "days")


def attendance_summary(attendance: DataFrame) -> DataFrame:
    """Per user the longest run and the run ending on the latest day (0 if absent then)."""
    runs = streaks.longest_and_current_run(attendance, ["user_id"], "login_date", "flag")
    return runs.select("user_id", F.col("longest_length").cast("int").alias("longest_days"), F.col("current_length").cast("int").alias("current_days"))


def top_orders_by_amount(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest orders by amount (ties by order id), numbered; duplicates kept."""
    top = orders.where(F.col("total_amount").isNotNull()).orderBy(
        F.desc("total_amount"), F.asc("order_id")
    ).limit(k)
    # at most k rows reach this window
    w = Window.orderBy(F.desc("total_amount"), F.asc("order_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rn"), "order_id", "user_id", F.col("total_amount").cast(MONEY)
    )


def top_orders_distinct_amount(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct amounts, each with its order of smallest id.

    A dense-rank filter lets each partition keep only rows of its own top ``k`` amounts before
    the single-partition step, so the global step sees at most ``k`` amounts per partition.
    """
    valid = orders.where(F.col("total_amount").isNotNull())
    w = Window.orderBy(F.desc("total_amount"))
    top = valid.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= k)
    best = top.groupBy("total_amount").agg(
        F.min_by(F.struct("order_id", "user_id", "create_date"), F.col("order_id")).alias("o")
    )
    return best.select(F.col("total_amount").cast(MONEY), "o.order_id", "o.user_id", "o.create_date")
