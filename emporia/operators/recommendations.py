"""Products that customers are likely to want: personal recommendations and bundles."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import as_of_ts, conform
from emporia.functions.sequence import running_index
from emporia.operators.merchandising import bought_together
from emporia.session import checkpointed
from emporia.sources.tables import Shop

PAIR = ["customer_id", "product_id"]
SIGNALS = ["wished", "in_cart", "companion"]
#: Pairs without any purchase that each kind of interest starts with, so that a few lucky ones do not count as a pattern.
DOUBT = 20
#: Baskets that one task searches for bundles.
TASK_BASKETS = 10_000


def product_bundles(shop: Shop, min_orders: int = 3, one_in: int = 20_000) -> DataFrame:
    """Sets of three or more products that at least ``min_orders`` orders and one order ``one_in`` hold.

    No more than ``one_in`` times the mean basket size of products can be that
    frequent, so the list of frequent products that every task gets is bounded.
    """
    lines = shop.order_detail.filter("quantity > 0").select("order_id", "product_id")
    lines = lines.join(shop.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    lines = lines.join(shop.shop_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).filter("size(items) >= 3")
    baskets = checkpointed(baskets.select("items"))
    n = baskets.count()
    # The trees that a task builds hold its baskets and those of its products, so there are more tasks for more baskets.
    tasks = max(baskets.rdd.getNumPartitions(), -(-n // TASK_BASKETS))
    least = max(min_orders, -(-shop.shop_orders.count() // one_in))
    # Half an order less, so that rounding the share cannot ask for one order too many.
    share = min(1.0, (least - 0.5) / max(n, 1))
    sets = FPGrowth(itemsCol="items", minSupport=share, numPartitions=tasks).fit(baskets.repartition(tasks)).freqItemsets.filter((F.size("items") >= 3) & (F.col("freq") >= least))
    return conform(sets.select(F.array_join(F.array_sort("items").cast("array<string>"), ",").alias("products"),
                               F.size("items").alias("size"), F.col("freq").alias("orders")),
                   "products string, size int, orders bigint")


def _purchases(shop: Shop, before: str) -> DataFrame:
    """When each customer first ordered each known product, for orders before ``before``."""
    orders = shop.shop_orders.filter(F.col("date") < as_of_ts(before)).select(F.col("id").alias("order_id"), "customer_id", "date")
    lines = shop.order_detail.filter("quantity > 0").select("order_id", "product_id").join(orders, "order_id")
    return lines.groupBy(*PAIR).agg(F.min("date").alias("first_at"))


def _interests(shop: Shop, bought: DataFrame, companions: DataFrame, before: str) -> DataFrame:
    """Products that customers wished for, put in the cart, or that go with what they bought, but did not buy yet."""
    carts = shop.shopping_cart.filter(F.col("date") < as_of_ts(before))
    found = {"wished": shop.wish_list, "in_cart": carts, "companion": bought.join(companions, "product_id").drop("product_id")
             .withColumnRenamed("other_id", "product_id")}
    rows = [df.select(*PAIR, *[F.lit(s == name).alias(s) for s in SIGNALS]) for name, df in found.items()]
    pairs = reduce(DataFrame.union, rows).groupBy(*PAIR).agg(*[F.max(s).alias(s) for s in SIGNALS])
    return pairs.join(bought, PAIR, "left_anti")


def _chances(products: DataFrame, bought: DataFrame, customers: int, growth: float) -> DataFrame:
    """Per product, its buyers and the chance that somebody who did not buy it yet does so within the next period."""
    buyers = products.join(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), "product_id", "left").na.fill(0)
    chance = F.col("buyers") * F.lit(growth) / F.greatest(F.lit(customers) - F.col("buyers"), F.lit(1))
    return buyers.withColumn("chance", F.least(chance, F.lit(1.0)))


def product_recommendations(shop: Shop, as_of: str, learn_from: str, n: int = 10) -> DataFrame:
    """The ``n`` products each customer most probably orders next, among those not ordered before ``as_of``.

    Every product has a chance that follows from its number of buyers. What a
    wish, a cart row or a companion of an earlier purchase adds to it is learned
    from the time between ``learn_from`` and ``as_of``: how many such pairs became
    purchases beyond those that the products' popularity explains. Best sellers
    complete the list; a customer with k purchases needs no more than the first
    n + k of them, so the work grows with the purchases, not with customers times products.
    """
    people = shop.accounts.filter("customer IS NOT NULL").select(F.col("id").alias("customer_id"))
    products = shop.products.select(F.col("id").alias("product_id"))
    bought = checkpointed(_purchases(shop, as_of).join(people, "customer_id", "left_semi").join(products, "product_id", "left_semi"))
    earlier, new = (bought.filter(F.col("first_at") < as_of_ts(learn_from)), bought.filter(F.col("first_at") >= as_of_ts(learn_from)))
    customers, n_new = people.count(), new.count()
    growth = n_new / max(bought.count() - n_new, 1)

    past = shop.replace(shop_orders=shop.shop_orders.filter(F.col("date") < as_of_ts(learn_from)))
    companions = checkpointed(bought_together(past, n).select("product_id", "other_id"))
    known = _interests(shop, earlier, companions, learn_from).join(_chances(products, earlier, customers, growth), "product_id")
    known = known.join(new.select(*PAIR, F.lit(1).alias("hit")), PAIR, "left")
    gains = known.groupBy(*SIGNALS).agg(((F.count("hit") - F.sum("chance")) / (F.count("*") + DOUBT)).alias("gain"))
    gains = checkpointed(gains.select(*SIGNALS, F.greatest(F.round("gain", 6), F.lit(0.0)).alias("gain")))

    chances = _chances(products, bought, customers, growth)
    ranked = checkpointed(running_index(chances, [], [F.desc("buyers"), F.col("product_id")],
                                        F.struct(-F.col("buyers"), F.floor(F.col("product_id") / 100_000)), "place"))
    wanted = _interests(shop, bought, companions, as_of).join(people, "customer_id", "left_semi").join(gains, SIGNALS, "left")
    wanted = wanted.join(ranked, "product_id").select(*PAIR, (F.col("chance") + F.coalesce("gain", F.lit(0.0))).alias("score"), "place")
    counts = people.join(bought.groupBy("customer_id").agg(F.count("*").alias("k")), "customer_id", "left").na.fill(0)
    sellers = counts.select("customer_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("k") + n)).alias("place")).join(ranked, "place")
    sellers = sellers.join(bought, PAIR, "left_anti").select(*PAIR, F.col("chance").alias("score"), "place")

    choice = wanted.unionByName(sellers).groupBy(*PAIR).agg(F.max("score").alias("score"), F.min("place").alias("place"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    top = choice.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    return conform(top, "customer_id bigint, rank int, product_id bigint")


BEST_SELLER_HITS_SQL = """
WITH customers AS (SELECT DISTINCT id FROM accounts WHERE customer IS NOT NULL),
bought AS (
  SELECT customer_id, product_id, min(date) AS first_at FROM shop_orders o JOIN order_detail d ON d.order_id = o.id
  WHERE quantity > 0 AND customer_id IN (FROM customers) AND product_id IN (SELECT id FROM products) GROUP BY ALL
), later AS (SELECT customer_id, product_id FROM bought WHERE first_at >= TIMESTAMP '2026-10-01'),
before AS (SELECT customer_id, product_id FROM bought WHERE first_at < TIMESTAMP '2026-10-01'),
sellers AS (SELECT product_id, count(*) AS buyers FROM before GROUP BY product_id),
listed AS (
  SELECT c.id AS customer_id, s.product_id FROM customers c CROSS JOIN sellers s ANTI JOIN before b
    ON b.customer_id = c.id AND b.product_id = s.product_id
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY buyers DESC, s.product_id) <= 10
)
SELECT (SELECT count(*) FROM later), (SELECT count(*) FROM later JOIN listed USING (customer_id, product_id))
"""
