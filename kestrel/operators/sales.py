"""Price history, baskets, checkout funnel and sales facts of the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def price_history(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Price intervals ``sku_id, price, valid_from, valid_to`` (end excluded; null: open).

    A listed product's own price holds until its first change. Different prices set on one day
    share an interval.
    """
    later = Window.partitionBy("sku_id").orderBy(F.unix_date("change_date")).rangeBetween(1, Window.unboundedFollowing)
    changed = changes.distinct().select(
        "sku_id", F.col("new_price").alias("price"), F.col("change_date").alias("valid_from"),
        F.first("change_date").over(later).alias("valid_to"))
    first = changes.groupBy("sku_id").agg(F.min("change_date").alias("valid_to"))
    listed = products.join(first, "sku_id", "left").select("sku_id", "price", F.lit(None).cast("date").alias("valid_from"), "valid_to")
    return listed.unionByName(changed)


def bought_together(lines: DataFrame, n: int = 5) -> DataFrame:
    """Each product's ``n`` most frequent partners in orders, and their share of its orders."""
    baskets = lines.select("order_id", "sku_id").distinct()
    held = baskets.groupBy("sku_id").agg(F.count("*").alias("held"))
    once = baskets.join(baskets.withColumnRenamed("sku_id", "other_sku_id"), "order_id").where(
        "sku_id < other_sku_id").groupBy("sku_id", "other_sku_id").agg(F.count("*").alias("orders"))
    both = once.union(once.select("other_sku_id", "sku_id", "orders"))
    rank = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("orders"), "other_sku_id"))
    return both.withColumn("rn", rank).where(F.col("rn") <= n).join(held, "sku_id").select(
        "sku_id", "rn", "other_sku_id", "orders", (F.col("orders") / F.col("held")).alias("share"))


def checkout_funnel(clicks: DataFrame, within_ms: int = 900_000) -> DataFrame:
    """Users per day who saw a product, then the cart, then paid, within a time of the product click.

    A user's clicks are cut into slices as long as that time. Cart and pay clicks are copied to the
    slice before theirs, so each slice is complete for its product clicks and a busy user's log is
    spread over many tasks.
    """
    step = F.when(F.startswith("url", F.lit("./prod")), 1).when(F.startswith("url", F.lit("./cart")), 2).when(
        F.startswith("url", F.lit("./pay")), 3)
    home = F.floor(F.col("ts") / within_ms)
    steps = clicks.where("user IS NOT NULL").select("user", "ts", step.alias("step")).where("step IS NOT NULL")
    sliced = steps.withColumn("slice", F.explode(F.when(F.col("step") == 1, F.array(home)).otherwise(F.array(home, home - 1))))
    after = Window.partitionBy("user", "slice").orderBy(-F.col("ts")).rangeBetween(Window.unboundedPreceding, -1)
    paid = sliced.withColumn("pay", F.min(F.when(F.col("step") == 3, F.col("ts"))).over(after))
    cart = F.min(F.when(F.col("step") == 2, F.struct(F.col("ts").alias("at"), "pay"))).over(after)
    limit = F.col("ts") + within_ms
    reached = F.when(F.col("cart.pay") < limit, 3).when(F.col("cart.at") < limit, 2).otherwise(1)
    day = F.date_from_unix_date(F.floor(F.col("ts") / DAY_MS).cast("int"))
    users = paid.withColumn("cart", cart).where("step = 1").groupBy(day.alias("day"), "user").agg(F.max(reached).alias("reached"))
    counts = users.groupBy("day").agg(*[F.count_if(F.col("reached") >= k).alias(f"n{k}") for k in (1, 2, 3)])
    return counts.selectExpr("day", "stack(3, 1, 'product', n1, 2, 'cart', n2, 3, 'pay', n3) AS (step, page, users)")


def split_sales(lines: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales facts of all good order lines, and the bad lines as they are with a ``reason``.

    A line is bad when its order is unknown or it has no price.
    """
    known = orders.select(F.col("order_id").alias("known_id"), "user_id")
    joined = lines.join(known, lines["order_id"] == known["known_id"], "left").withColumn(
        "reason", F.when(F.col("known_id").isNull(), "no_order").when(F.col("price").isNull(), "no_price"))
    good = joined.where("reason IS NULL").join(users.select("user_id", "gender"), "user_id", "left").join(
        products.select("sku_id", "category_id"), "sku_id", "left")
    facts = good.select(
        "order_detail_id", "order_id", "user_id", "gender", "sku_id", "category_id", "create_date",
        F.col("sku_num").alias("units"), (F.col("price") * F.col("sku_num")).cast("decimal(38,2)").alias("amount"))
    return facts, joined.where("reason IS NOT NULL").select(*lines.columns, "reason")
