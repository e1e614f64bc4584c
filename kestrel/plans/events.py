"""Per-event running state, sequence patterns and time-bounded joins over the two event logs.

These jobs are defined over the arrival order of a log (``pos`` = 0-based position) or over
each key's events in (time, arrival) order. They run as batch jobs over the stored logs; the
streaming forms of the per-click jobs live in ``kestrel.plans.click_streams``.

SQL constants named ``*_SQL`` state a result over the tables as views; constants named
``*_POS_SQL`` also use ``click_events_pos`` / ``app_events_pos``, the logs with their
arrival position as column ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import patterns as P
from kestrel.operators import stateful as S
from kestrel.session import keep_state_on_disk, run_dir
from kestrel.sources.streams import read_table_stream
from kestrel.sources.tables import add_position, read_table, read_with_position, table_path
from kestrel.streaming import clocked
from kestrel.streaming.amended import amended_hours
from kestrel.streaming.carried import running_rows
from kestrel.streaming.patterns import amended_matches
from kestrel.streaming.runner import StreamRun, append_rows

APP_COLS = ["user_id", "order_id", "event_type", "ip_address", "channel", "status", "ts"]

LOGINS = ["login_fail", "login_success"]

PAY_WITHIN_MS = 900_000

# Rules of consecutive actions, each in force from its start (epoch ms, UTC) until the next.
ACTION_RULES = [
    ("login_success", "create", 1633046400000),  # 2021-10-01T00:00:00Z
    ("create", "pay", 1634256000000),  # 2021-10-15T00:00:00Z
]


def _clicks_pos(spark, d):
    return read_with_position(spark, d, "click_events", ["user", "url", "ts"]).where(F.col("user").isNotNull())


def _app(spark, d):
    return P.distinct_events(read_with_position(spark, d, "app_events", APP_COLS))


def running_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the number of clicks by the same user so far."""
    return S.running_count(_clicks_pos(spark, data_dir)).select("pos", "user", "url", "ts", "n")


RUNNING_CLICK_COUNT_POS_SQL = """
SELECT pos, "user", url, ts, count(*) OVER (PARTITION BY "user" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS n
FROM click_events_pos WHERE "user" IS NOT NULL
"""


def running_click_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the user's greatest timestamp so far and the url of their first click."""
    return S.running_max_first_fields(_clicks_pos(spark, data_dir))


RUNNING_CLICK_MAX_POS_SQL = """
SELECT pos, "user", first(url ORDER BY pos) OVER (PARTITION BY "user") AS url,
       max(ts) OVER (PARTITION BY "user" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS max_ts
FROM click_events_pos WHERE "user" IS NOT NULL
"""


def running_latest_click_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the user's latest-timestamped row so far; the earlier row wins ties."""
    return S.running_latest_row(_clicks_pos(spark, data_dir))


RUNNING_LATEST_CLICK_ROW_POS_SQL = """
WITH r AS (SELECT pos, "user", arg_max(struct_pack(ts := ts, neg := -pos, url := url), struct_pack(ts := ts, neg := -pos))
           OVER (PARTITION BY "user" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS b
           FROM click_events_pos WHERE "user" IS NOT NULL)
SELECT pos, "user", -b.neg AS best_pos, b.url AS url, b.ts AS ts FROM r
"""


def every_fifth_mean_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every fifth click of a user, the integer mean timestamp of all their clicks so far."""
    return S.every_nth_mean(_clicks_pos(spark, data_dir), n=5)


EVERY_FIFTH_MEAN_TS_POS_SQL = """
WITH r AS (SELECT "user", count(*) OVER w AS n, sum(ts::HUGEINT) OVER w AS s FROM click_events_pos
           WHERE "user" IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY pos ROWS UNBOUNDED PRECEDING))
SELECT "user", n, (s // n)::BIGINT AS avg_ts FROM r WHERE n % 5 = 0
"""


def user_click_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwindowed click count per user as a changelog of insert, retract and update rows."""
    return S.count_changelog(_clicks_pos(spark, data_dir))


USER_CLICK_CHANGELOG_POS_SQL = """
WITH r AS (SELECT pos, "user", count(*) OVER (PARTITION BY "user" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS n
           FROM click_events_pos WHERE "user" IS NOT NULL)
SELECT pos, '+I' AS op, "user", n AS cnt FROM r WHERE n = 1
UNION ALL SELECT pos, '-U', "user", n - 1 FROM r WHERE n > 1
UNION ALL SELECT pos, '+U', "user", n FROM r WHERE n > 1
"""


def running_top_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the user with the most clicks so far; the latest update wins ties."""
    return S.running_leader(_clicks_pos(spark, data_dir))


RUNNING_TOP_VIEWER_POS_SQL = """
WITH r AS (SELECT pos, "user", count(*) OVER (PARTITION BY "user" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS n
           FROM click_events_pos WHERE "user" IS NOT NULL),
m AS (SELECT pos, max(struct_pack(c := n, p := pos, k := "user")) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS b FROM r)
SELECT pos, b.k AS leader, b.c AS leader_cnt FROM m
"""


def late_click_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 10-second windows with a 5-second delay, dropping closed-window rows."""
    rows = read_with_position(spark, data_dir, "click_events", ["user", "ts"])
    return S.late_window_counts(rows, size_ms=10_000, delay_ms=5_000)


LATE_CLICK_WINDOW_COUNTS_POS_SQL = """
WITH s AS (SELECT "user", ts, max(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM click_events_pos)
SELECT "user", to_timestamp((ts // 10000) * 10) AS window_start, to_timestamp((ts // 10000 + 1) * 10) AS window_end,
       count(*) AS cnt
FROM s WHERE "user" IS NOT NULL AND (seen IS NULL OR seen < (ts // 10000 + 1) * 10000 + 5000) GROUP BY ALL
"""


def two_longest_urls_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user the two longest clicked URLs (code points), ties by URL ascending."""
    rows = read_table(spark, data_dir, "click_events", ["user", "url"]).where(
        F.col("user").isNotNull() & F.col("url").isNotNull()
    ).withColumn("url_length", F.char_length("url").cast("int"))
    top = S.top_n_per_key(rows, "user", "url_length", "url", 2)
    return top.select("user", F.col("rn").cast("int"), "url", "url_length")


TWO_LONGEST_URLS_PER_USER_SQL = """
SELECT "user", rn::INT AS rn, url, url_length FROM (
  SELECT "user", url, length(url)::INT AS url_length,
         row_number() OVER (PARTITION BY "user" ORDER BY length(url) DESC, url) AS rn
  FROM click_events WHERE "user" IS NOT NULL AND url IS NOT NULL) WHERE rn <= 2
"""


def login_fail_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three failed logins in a row per user with their timestamps; matches may overlap."""
    return _fail_triples(_app(spark, data_dir).where(F.col("event_type").isin(LOGINS)))


def _fail_triples(logins: DataFrame) -> DataFrame:
    m = P.match_consecutive(logins, "user_id", F.col("event_type") == "login_fail", 3)
    return m.select("user_id", F.col("ts_1").alias("first_ts"), F.col("ts_2").alias("second_ts"),
                    F.col("ts_3").alias("third_ts"))


LOGIN_FAIL_TRIPLES_POS_SQL = """
WITH d AS (SELECT user_id, event_type, ts, min(pos) AS pos FROM app_events_pos
           WHERE event_type IN ('login_fail', 'login_success')
           GROUP BY user_id, order_id, event_type, ip_address, channel, status, ts),
o AS (SELECT user_id, event_type AS e, ts,
             lead(event_type, 1) OVER w AS e1, lead(event_type, 2) OVER w AS e2,
             lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, pos))
SELECT user_id, ts AS first_ts, t1 AS second_ts, t2 AS third_ts FROM o
WHERE e = 'login_fail' AND e1 = 'login_fail' AND e2 = 'login_fail'
"""


def login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that alert under the login-failure state machine (third failure in a row on)."""
    return _fail_alerts(_app(spark, data_dir))


def _fail_alerts(events: DataFrame) -> DataFrame:
    alerts = P.fail_streak_alerts(events, "user_id", F.col("event_type") == "login_fail", 3)
    return alerts.select("user_id", "ts", "ip_address")


LOGIN_FAIL_ALERTS_POS_SQL = """
WITH d AS (SELECT user_id, event_type, ip_address, ts, min(pos) AS pos FROM app_events_pos
           GROUP BY user_id, order_id, event_type, ip_address, channel, status, ts),
o AS (SELECT *, lag(event_type, 1) OVER w AS p1, lag(event_type, 2) OVER w AS p2
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, pos))
SELECT user_id, ts, ip_address FROM o WHERE event_type = 'login_fail' AND p1 = 'login_fail' AND p2 = 'login_fail'
"""


def action_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose previous and current actions equal the rule in force at that time."""
    return _rule_matches(_app(spark, data_dir))


def _rule_matches(events: DataFrame) -> DataFrame:
    rules = events.sparkSession.createDataFrame(ACTION_RULES, "first string, second string, effective_from bigint")
    return P.match_rule_pairs(events, rules, "user_id", "event_type")


ACTION_RULE_MATCHES_POS_SQL = """
WITH d AS (SELECT user_id, event_type, ts, min(pos) AS pos FROM app_events_pos
           GROUP BY user_id, order_id, event_type, ip_address, channel, status, ts),
o AS (SELECT user_id, ts, lag(event_type) OVER (PARTITION BY user_id ORDER BY ts, pos) AS prev_action, event_type AS action FROM d)
SELECT * FROM o WHERE (ts >= 1634256000000 AND prev_action = 'create' AND action = 'pay')
   OR (ts >= 1633046400000 AND ts < 1634256000000 AND prev_action = 'login_success' AND action = 'create')
"""


def order_pay_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each created order with its first payment within 15 minutes, or else a timeout."""
    return _paid_or_timeout(read_table(spark, data_dir, "app_events", APP_COLS))


def _paid_or_timeout(events: DataFrame) -> DataFrame:
    app = events.distinct().where(F.col("order_id").isNotNull())
    creates = app.where(F.col("event_type") == "create")
    pays = app.where(F.col("event_type") == "pay")
    r = P.next_event_within(creates, pays, "order_id", "ts", PAY_WITHIN_MS, carry=["user_id"])
    return r.select("order_id", "user_id", F.col("start_ts").alias("create_ts"),
                    F.col("follow_ts").alias("pay_ts"), "status")


ORDER_PAY_TIMEOUT_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_events WHERE order_id IS NOT NULL),
c AS (SELECT * FROM d WHERE event_type = 'create'),
p AS (SELECT c.order_id, c.user_id, c.ts AS create_ts,
             (SELECT min(x.ts) FROM d x WHERE x.order_id = c.order_id AND x.event_type = 'pay' AND x.ts >= c.ts) AS first_pay
      FROM c)
SELECT order_id, user_id, create_ts, CASE WHEN first_pay - create_ts < 900000 THEN first_pay END AS pay_ts,
       CASE WHEN first_pay - create_ts < 900000 THEN 'paid' ELSE 'timeout' END AS status
FROM p
"""


def order_click_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order creation joined to the same user's clicks from 5 s before to 10 s after."""
    creates = read_table(spark, data_dir, "app_events", ["user_id", "order_id", "event_type", "ts"]).where(
        F.col("event_type") == "create"
    ).select("user_id", "order_id", F.col("ts").alias("order_ts"))
    clicks = read_table(spark, data_dir, "click_events", ["user", "url", "ts"]).select(
        "user", "url", F.col("ts").alias("click_ts")
    )
    j = P.interval_join(creates, clicks, "user_id", "user", "order_ts", "click_ts", -5_000, 10_000)
    return j.select("order_id", "user", "order_ts", "click_ts", "url")


ORDER_CLICK_INTERVAL_JOIN_SQL = """
SELECT a.order_id, c."user", a.ts AS order_ts, c.ts AS click_ts, c.url
FROM app_events a JOIN click_events c ON a.user_id = c."user" AND c.ts BETWEEN a.ts - 5000 AND a.ts + 10000
WHERE a.event_type = 'create'
"""


def payment_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """App payments joined to provider callbacks of the same order over all history."""
    app = read_table(spark, data_dir, "app_events", ["order_id", "event_type", "status", "ts"])
    return _paid_and_called_back(app, app)


def _paid_and_called_back(app: DataFrame, provider: DataFrame) -> DataFrame:
    pays = app.where(F.col("event_type") == "pay").select("order_id", F.col("ts").alias("app_ts"))
    gw = provider.where(F.col("event_type") == "gateway_pay").select(
        "order_id", F.col("ts").alias("gateway_ts"), F.col("status").alias("gateway_status")
    )
    return pays.join(gw, "order_id").select("order_id", "app_ts", "gateway_ts", "gateway_status")


PAYMENT_HISTORY_JOIN_SQL = """
SELECT p.order_id, p.ts AS app_ts, g.ts AS gateway_ts, g.status AS gateway_status
FROM app_events p JOIN app_events g ON p.order_id = g.order_id
WHERE p.event_type = 'pay' AND g.event_type = 'gateway_pay'
"""


def payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """App payments paired with provider callbacks within 5 s, or reported as missing a side."""
    return _reconciled(read_table(spark, data_dir, "app_events", APP_COLS))


def _reconciled(events: DataFrame) -> DataFrame:
    app = events.distinct().where(F.col("order_id").isNotNull()).withColumn("rid", F.struct(*APP_COLS))
    pays = app.where(F.col("event_type") == "pay")
    gw = app.where(F.col("event_type") == "gateway_pay")
    return P.reconcile(pays, gw, "order_id", 5_000)


PAYMENT_RECONCILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_events WHERE order_id IS NOT NULL),
a AS (SELECT order_id, ts FROM d WHERE event_type = 'pay'),
g AS (SELECT order_id, ts FROM d WHERE event_type = 'gateway_pay')
SELECT a.order_id, a.ts AS app_ts, g.ts AS gateway_ts, 'matched' AS status
FROM a JOIN g ON a.order_id = g.order_id AND abs(a.ts - g.ts) <= 5000
UNION ALL
SELECT order_id, ts, NULL, 'missing_gateway' FROM a
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.order_id = a.order_id AND abs(a.ts - g.ts) <= 5000)
UNION ALL
SELECT order_id, NULL, ts, 'missing_app' FROM g
WHERE NOT EXISTS (SELECT 1 FROM a WHERE g.order_id = a.order_id AND abs(a.ts - g.ts) <= 5000)
"""


def periodic_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, timers 10 s after an arming click emit the user's lifetime click count."""
    clicks = read_table(spark, data_dir, "click_events", ["user", "ts"]).where(F.col("user").isNotNull())
    return S.periodic_counts(clicks, 10_000)


def periodic_user_count_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodic count as a stream: keyed state with event-time timers, drained to the end."""
    from kestrel.operators.windows import with_event_time
    from kestrel.plans.clicks import CLICK_LATENESS
    from kestrel.streaming.keyed import periodic_count_stream
    from kestrel.streaming.runner import drain

    def build(s):
        return periodic_count_stream(with_event_time(s, delay=CLICK_LATENESS).where(F.col("user").isNotNull()))

    return drain(spark, "periodic_user_count", data_dir, "click_events", build)


def _known_users(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "click_events").where(F.col("user").isNotNull()).select(*columns)


def delayed_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click written when it arrives and again ten seconds later by the clock."""
    clicks = _known_users(spark, data_dir, "user", "url", "ts")
    return clocked.notices_repeated_after(clicks, StreamRun(run_dir(spark, "delayed-notice")), delay_ms=10_000)


def expiring_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counts per user; the count of a user without clicks for 30 minutes, by the clock, starts again."""
    return clocked.counts_until_idle(_known_users(spark, data_dir, "user"), StreamRun(run_dir(spark, "expiring-counts")), "user", idle_ms=1_800_000)


def processing_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counts per user in tumbling 5 s and sliding 10 s / 5 s windows of the time at which clicks arrive."""
    return clocked.arrival_windows(_known_users(spark, data_dir, "user"), StreamRun(run_dir(spark, "arrival-windows")), "user", slide_ms=5_000)


def login_fail_alerts_streaming(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Login-failure alerts as a stream: a late event amends the alerts of the failures around it."""
    return amended_matches(spark, "login_fail_alerts", data_dir, "app_events", "user_id", APP_COLS, _fail_alerts, "ts", look_back=2, run=run)


def login_fail_triples_streaming(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Triples of failed logins as a stream: a late login amends the triples around it."""
    return amended_matches(spark, "login_fail_triples", data_dir, "app_events", "user_id", APP_COLS, _fail_triples, "third_ts",
                           look_back=2, where=F.col("event_type").isin(LOGINS), run=run)


def action_rule_matches_streaming(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Rule matches as a stream: broadcast rules, each user's last action kept; a late action amends the match after it."""
    return amended_matches(spark, "action_rule_matches", data_dir, "app_events", "user_id", APP_COLS, _rule_matches, "ts", look_back=1, run=run)


def payment_history_join_streaming(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Payments joined to callbacks as two streams; both histories stay in the state store, without a time bound,
    so each pair is written once, in whichever order its rows arrive."""
    keep_state_on_disk(spark)
    pays, callbacks = (read_table_stream(spark, data_dir, "app_events", batch_bytes=1 << 30) for _ in range(2))
    return append_rows(_paid_and_called_back(pays, callbacks), run or StreamRun(run_dir(spark, "payment_history_join")))


def order_click_interval_join_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-to-click interval join as a stream-stream join; both sides carry a watermark,
    so join state older than the bound and the lateness is dropped. Rows meet by user and span of 15 s, so a
    busy user's creations are not compared with all of their clicks."""
    from kestrel.plans.clicks import CLICK_LATENESS
    from kestrel.streaming.runner import drain_tables

    def build(s):
        creates = (s["app_events"].where(F.col("event_type") == "create")
                   .select("user_id", "order_id", F.col("ts").alias("order_ts"))
                   .withColumn("order_time", F.timestamp_millis("order_ts"))
                   .withWatermark("order_time", CLICK_LATENESS))
        clicks = (s["click_events"].select("user", "url", F.col("ts").alias("click_ts"))
                  .withColumn("click_time", F.timestamp_millis("click_ts"))
                  .withWatermark("click_time", CLICK_LATENESS))
        span = lambda ms: F.floor(ms / 15_000)
        creates = creates.withColumn("near", F.explode(F.sequence(span(F.col("order_ts") - 5_000), span(F.col("order_ts") + 10_000))))
        clicks = clicks.withColumn("span", span(F.col("click_ts")))
        cond = (
            (F.col("user_id") == F.col("user")) & (F.col("near") == F.col("span"))
            & (F.col("click_time") >= F.col("order_time") - F.expr("INTERVAL 5 SECONDS"))
            & (F.col("click_time") <= F.col("order_time") + F.expr("INTERVAL 10 SECONDS"))
        )
        return creates.join(clicks, cond).select("order_id", "user", "order_ts", "click_ts", "url")

    return drain_tables(spark, "order_click_interval_join", data_dir, ["app_events", "click_events"], build)


def payment_reconcile_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment reconciliation as a stream: a late payment or callback amends what was reported as missing."""
    return amended_hours(spark, "payment_reconcile", data_dir, "app_events", APP_COLS, _reconciled,
                         F.coalesce("app_ts", "gateway_ts"), before_ms=5_000, after_ms=5_000)


def order_pay_timeout_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment timeouts as a stream: a timeout is reported once 15 minutes have passed; a late payment amends it."""
    return amended_hours(spark, "order_pay_timeout", data_dir, "app_events", APP_COLS, _paid_or_timeout, F.col("create_ts"), after_ms=PAY_WITHIN_MS)


def running_top_viewer_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running top viewer as a stream: per-user counts and the leader are carried between micro-batches."""
    clicks = add_position(spark, read_table_stream(spark, data_dir, "click_events"), table_path(data_dir, "click_events"))
    return running_rows(clicks.where(F.col("user").isNotNull()), StreamRun(run_dir(spark, "running_top_viewer")), S.running_leader)
