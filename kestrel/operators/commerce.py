"""Sales, product and order analytics over the shop tables.

Each function takes the input DataFrames and returns a lazy result. Aggregations run before
joins so that a join only sees one row per product or user, and dimension lookups are left
to the planner, whose adaptive execution broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import format_grouped_2dp, half_even_div_2dp
from kestrel.operators import streaks

MONEY = "decimal(16,2)"
MONEY_SUM = "decimal(38,2)"


def sku_units(detail: DataFrame) -> DataFrame:
    """Units sold per product: ``sku_id, units``."""
    return detail.groupBy("sku_id").agg(F.sum("sku_num").alias("units"))


def with_category(units: DataFrame, sku: DataFrame) -> DataFrame:
    """Attach each product's category; unknown products and null categories drop out."""
    cats = sku.select("sku_id", "category_id").where(F.col("category_id").isNotNull())
    return units.join(cats, "sku_id")


def category_price_summary(sku: DataFrame) -> DataFrame:
    """Count, sum, min, exact mean and max of list price per category (null is a group)."""
    return sku.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("price").cast(MONEY_SUM).alias("price_sum"),
        F.min("price").alias("price_min"),
        (F.sum("price").cast("double") / F.count("price")).alias("price_mean"),
        F.max("price").alias("price_max"),
    )


def longest_name_per_category(sku: DataFrame) -> DataFrame:
    """Longest name per category in code points, ties to the greatest name (binary order)."""
    best = (
        sku.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.max(F.struct(F.char_length("name").alias("n"), F.col("name").alias("s"))).alias("b"))
    )
    return best.select("category_id", F.col("b.s").alias("name"), F.col("b.n").cast("int").alias("name_length"))


def category_name_list(sku: DataFrame, sep: str = ", ") -> DataFrame:
    """Names of each category joined by ``sep`` in product-id order."""
    grouped = (
        sku.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sort_array(F.collect_list(F.struct("sku_id", "name"))).alias("items"))
    )
    return grouped.select("category_id", F.array_join(F.col("items.name"), sep).alias("names"))


def daily_distinct_counts(detail: DataFrame) -> DataFrame:
    """Per day: lines, distinct orders and distinct products, exactly.

    Distinct counts are taken as two plain aggregations over de-duplicated pairs rather than
    one expanded aggregate, so each pass shuffles only (day, id) pairs.
    """
    lines = detail.groupBy("create_date").agg(F.count(F.lit(1)).alias("lines"))
    orders = (
        detail.select("create_date", "order_id").distinct()
        .groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"))
    )
    products = (
        detail.select("create_date", "sku_id").distinct()
        .groupBy("create_date").agg(F.count(F.lit(1)).alias("products"))
    )
    return lines.join(orders, "create_date").join(products, "create_date")


def sku_mean_units_text(detail: DataFrame) -> DataFrame:
    """Mean units per line of each product as ``###,###.00`` text, rounded half to even.

    The mean is rounded exactly from the integer sum and count, so no binary fraction can
    tip a half-way case.
    """
    g = detail.groupBy("sku_id").agg(F.sum("sku_num").alias("s"), F.count("sku_num").alias("n"))
    return g.select("sku_id", format_grouped_2dp(half_even_div_2dp(F.col("s"), F.col("n"))).alias("mean_units"))


def category_running_median(sku: DataFrame) -> DataFrame:
    """Running median of list price per category in price order, equal prices included.

    For a product whose price has ``c`` products at or below it in its category, the running
    median is the mean of the prices at sorted positions ``(c-1) div 2`` and ``c div 2``. Those
    two prices are fetched by an equi-join on (category, position) instead of re-sorting a
    growing frame for every row.
    """
    base = sku.where(F.col("category_id").isNotNull()).select("sku_id", "category_id", "price")
    w_pos = Window.partitionBy("category_id").orderBy("price", "sku_id")
    w_upto = Window.partitionBy("category_id").orderBy("price").rangeBetween(Window.unboundedPreceding, 0)
    ranked = base.select(
        "*",
        (F.row_number().over(w_pos) - 1).alias("_pos"),
        F.count(F.lit(1)).over(w_upto).alias("_upto"),
    )
    at = ranked.select("category_id", F.col("_pos").alias("_k"), F.col("price").alias("_v"))
    lo = ranked.withColumn("_k", F.floor((F.col("_upto") - 1) / 2)).join(
        at.withColumnRenamed("_v", "_lo"), ["category_id", "_k"]
    ).drop("_k")
    both = lo.withColumn("_k", F.floor(F.col("_upto") / 2)).join(
        at.withColumnRenamed("_v", "_hi"), ["category_id", "_k"]
    )
    return both.select(
        "sku_id",
        "category_id",
        "price",
        ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias("running_median"),
    )


def sku_units_moving_sum(detail: DataFrame, before: int = 4, after: int = 4) -> DataFrame:
    """Daily units per product with a moving sum over neighbouring sale days (rows frame)."""
    daily = detail.groupBy("sku_id", "create_date").agg(F.sum("sku_num").alias("units"))
    w = Window.partitionBy("sku_id").orderBy("create_date").rowsBetween(-before, after)
    return daily.select("sku_id", "create_date", "units", F.sum("units").over(w).alias("moving_units"))


def category_middle_prices(sku: DataFrame) -> DataFrame:
    """Middle row(s) by (price, sku_id) per category: one for an odd count, two for even."""
    base = sku.where(F.col("category_id").isNotNull())
    w = Window.partitionBy("category_id").orderBy("price", "sku_id")
    wc = Window.partitionBy("category_id")
    ranked = base.select(
        "category_id", "sku_id", "price",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(wc).alias("_cnt"),
    )
    return ranked.where(
        (F.col("_rn") == F.ceil(F.col("_cnt") / 2)) | (F.col("_rn") == F.ceil((F.col("_cnt") + 1) / 2))
    ).select("category_id", "sku_id", F.col("price").cast(MONEY))


def nth_best_seller(detail: DataFrame, n: int = 2) -> DataFrame:
    """Products whose dense rank by units is ``n``; one all-null row when none exists.

    The n-th greatest distinct unit total is found with a distributed top-n over distinct
    totals (no global window), then products with that total are selected.
    """
    units = sku_units(detail)
    top = units.select("units").distinct().orderBy(F.desc("units")).limit(n)
    # at most n rows reach this window
    ranked_values = top.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("units"))))
    nth = ranked_values.where(F.col("_r") == n).select(F.col("units").alias("_units"))
    hits = units.join(F.broadcast(nth), units["units"] == nth["_units"]).select("sku_id", "units")
    one = units.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(hits.withColumn("_one", F.lit(1)), "_one", "left").select("sku_id", "units")


def category_best_seller(detail: DataFrame, sku: DataFrame) -> DataFrame:
    """Best seller(s) per category by units, ties kept, with the count of listed products."""
    sold = with_category(sku_units(detail), sku)
    best = sold.groupBy("category_id").agg(F.max("units").alias("_best"))
    listed = (
        sku.where(F.col("category_id").isNotNull())
        .groupBy("category_id").agg(F.count(F.lit(1)).alias("listed"))
    )
    return (
        sold.join(best, "category_id")
        .where(F.col("units") == F.col("_best"))
        .join(listed, "category_id")
        .select("category_id", "sku_id", "units", "listed")
    )


def above_category_average(detail: DataFrame, sku: DataFrame) -> DataFrame:
    """Products selling more units than the mean of sold products in their category.

    The comparison is exact in integers (units * count > sum), and the shown mean is
    floor(sum / count).
    """
    sold = with_category(sku_units(detail), sku)
    stats = sold.groupBy("category_id").agg(F.sum("units").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return (
        sold.join(stats, "category_id")
        .where(F.col("units").cast("decimal(38,0)") * F.col("_n") > F.col("_s"))
        .select(
            "sku_id", "category_id", "units",
            F.floor(F.col("_s").cast("decimal(38,0)") / F.col("_n")).cast("bigint").alias("avg_floor"),
        )
    )


def category_top_sellers(detail: DataFrame, sku: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` products by units per category with ``rank`` (ties share, gaps follow).

    A rank filter lets Spark limit each partition's candidates before the shuffle.
    """
    sold = with_category(sku_units(detail), sku)
    w = Window.partitionBy("category_id").orderBy(F.desc("units"))
    return (
        sold.withColumn("rk", F.rank().over(w))
        .where(F.col("rk") <= n)
        .select("category_id", "sku_id", "units", F.col("rk").cast("int"))
    )


def category_median_price(sku: DataFrame) -> DataFrame:
    """Exact median list price per category, interpolated between the middle values."""
    return (
        sku.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.percentile(F.col("price").cast("double"), 0.5).alias("median_price"))
    )


def sales_bands(detail: DataFrame, cold_max: int = 5000, hot_min: int = 20000) -> DataFrame:
    """Count products per sales band: cold up to ``cold_max`` units, hot from ``hot_min``."""
    band = (
        F.when(F.col("units") <= cold_max, F.lit("cold"))
        .when(F.col("units") >= hot_min, F.lit("hot"))
        .otherwise(F.lit("normal"))
    )
    return sku_units(detail).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("products"))


def first_year_sales(detail: DataFrame) -> DataFrame:
    """Units and revenue of each product in the first calendar year it sold."""
    yearly = detail.groupBy("sku_id", F.year("create_date").alias("year")).agg(
        F.sum("sku_num").alias("units"),
        F.sum(F.col("price") * F.col("sku_num")).alias("amount"),
    )
    first = yearly.groupBy("sku_id").agg(F.min_by(F.struct("year", "units", "amount"), F.col("year")).alias("f"))
    return first.select(
        "sku_id",
        F.col("f.year").cast("int").alias("first_year"),
        F.col("f.units").alias("units"),
        F.col("f.amount").cast(MONEY_SUM).alias("amount"),
    )


def low_sellers(detail: DataFrame, sku: DataFrame, year: int = 2021, limit: int = 100,
                as_of: str = "2022-01-10", recent_days: int = 30) -> DataFrame:
    """Products selling under ``limit`` units in ``year``, skipping ones listed recently.

    The year is a date range so the filter reaches the Parquet scan.
    """
    in_year = detail.where(
        (F.col("create_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("create_date") <= F.lit(f"{year}-12-31").cast("date"))
    )
    sold = in_year.groupBy("sku_id").agg(F.sum("sku_num").alias("order_num"))
    listed = sku.where(F.datediff(F.lit(as_of).cast("date"), F.col("from_date")) > recent_days)
    return sold.where(F.col("order_num") < limit).join(listed.select("sku_id", "name"), "sku_id").select(
        "sku_id", "name", "order_num"
    )


def peak_sales_day(detail: DataFrame) -> DataFrame:
    """Each product's day of most units; the earliest day wins ties."""
    daily = detail.groupBy("sku_id", "create_date").agg(F.sum("sku_num").alias("units"))
    best = daily.groupBy("sku_id").agg(
        F.max(F.struct(F.col("units"), (-F.unix_date("create_date")).alias("neg_day"))).alias("b")
    )
    return best.select(
        "sku_id", F.date_from_unix_date(-F.col("b.neg_day")).alias("create_date"), F.col("b.units").alias("units")
    )


def price_as_of(sku: DataFrame, changes: DataFrame, as_of: str = "2021-10-01") -> DataFrame:
    """Each product's price on ``as_of``: the latest change on or before it, else list price.

    Several different prices changed on the same latest day each give a row.
    """
    upto = changes.where(F.col("change_date") <= F.lit(as_of).cast("date"))
    last_day = upto.groupBy("sku_id").agg(F.max("change_date").alias("change_date"))
    latest = upto.join(last_day, ["sku_id", "change_date"]).select("sku_id", "new_price").distinct()
    return sku.select("sku_id", "price").join(latest, "sku_id", "left").select(
        "sku_id", F.coalesce("new_price", "price").cast(MONEY).alias("price")
    )


def daily_product_difference(detail: DataFrame, a: int = 1000011, b: int = 1000005,
                             measure: str = "units") -> DataFrame:
    """Per day, product ``a`` minus product ``b`` (units or revenue); a missing side is 0."""
    value = F.col("sku_num") if measure == "units" else F.col("price") * F.col("sku_num")
    sign = F.when(F.col("sku_id") == a, F.lit(1)).otherwise(F.lit(-1))
    both = detail.where(F.col("sku_id").isin(a, b))
    return both.groupBy("create_date").agg(F.coalesce(F.sum(value * sign), F.lit(0)).alias("diff"))


def monthly_target_streaks(detail: DataFrame, targets: dict[int, int], min_months: int = 2,
                           inclusive: bool = False) -> DataFrame:
    """Runs of consecutive months where a product's revenue beat its monthly target."""
    target = F.lit(None).cast("decimal(38,2)")
    for sku_id, value in sorted(targets.items(), reverse=True):
        target = F.when(F.col("sku_id") == sku_id, F.lit(value).cast("decimal(38,2)")).otherwise(target)
    monthly = (
        detail.where(F.col("sku_id").isin(*targets.keys()))
        .groupBy("sku_id", streaks.month_index("create_date").alias("_m"))
        .agg(F.sum(F.col("price") * F.col("sku_num")).alias("revenue"))
    )
    beat = (F.col("revenue") >= target) if inclusive else (F.col("revenue") > target)
    runs = streaks.consecutive_runs(monthly.where(beat), ["sku_id"], "_m")
    return runs.where(F.col("run_length") >= min_months).select(
        "sku_id",
        streaks.month_start_from_index("run_start").alias("start_month"),
        streaks.month_start_from_index("run_end").alias("end_month"),
        F.col("run_length").cast("int").alias("months"),
    )


def revenue_streak_products(detail: DataFrame, threshold: int = 10000, days: int = 3) -> DataFrame:
    """Products whose daily revenue beat ``threshold`` on ``days`` consecutive days."""
    daily = detail.groupBy("sku_id", "create_date").agg(F.sum(F.col("price") * F.col("sku_num")).alias("rev"))
    hot = daily.where(F.col("rev") > threshold)
    runs = streaks.date_runs(hot, ["sku_id"], "create_date")
    return runs.where(F.col("days") >= days).select("sku_id").distinct()
