"""Analyses of customers, products and shipping over the star schema.

They answer questions that need more than one grouping: exact medians and
scores over all people, pairs of products, and distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import days_between, exact_mean, exact_percent
from marketlake.operators.ranked import middle_ranks, ranked_values
from marketlake.plans.metrics import revenue_orders
from marketlake.plans.star import Star
from marketlake.session import staged

EARTH_RADIUS_KM = 6371
SCORES = 5


def review_response_median(star: Star, reviews: DataFrame) -> DataFrame:
    """Per purchase month of the reviewed order: reviews with both times and their exact median response hours.

    ``reviews`` are the cleaned reviews.  Durations count to the microsecond and may be negative; those of
    orders missing from the orders fact drop out.  For an even count the median is the mean of the two
    middle durations.  Columns: order_month, n_reviews, median_hours.
    """
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), F.col("year_month").alias("order_month"))
    orders = star.fact_orders.select("order_id", "order_purchase_date_id").join(dates, "order_purchase_date_id")
    micros = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    durations = reviews.select("order_id", micros.alias("us")).join(orders, "order_id").select("order_month", "us")
    middle = ranked_values(durations, "order_month", "us", middle_ranks())
    return middle.groupBy("order_month").agg(
        F.max("total").alias("n_reviews"), (F.avg(F.col("value").cast("double")) / 3_600_000_000).alias("median_hours")).orderBy("order_month")


def customer_rfm(star: Star) -> DataFrame:
    """Recency, frequency and monetary scores of every person with a revenue order, from 1 to 5 (best).

    A score is 1 plus the number of whole fifths of all people that are strictly worse, so equal values
    share a score.  Instead of ranking everybody, the values at the four limits between fifths are found
    and each person is compared with them.  Orders without items count, with no revenue; orders without a
    customer record drop out.  Columns: customer_unique_id, n_orders, revenue, last_order_date,
    recency_days (to the latest order of all), recency_score, frequency_score, monetary_score.
    """
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), "date")
    revenue = star.fact_order_items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    people = staged(
        revenue_orders(star.fact_orders).select("order_id", "customer_id", "order_purchase_date_id")
        .join(star.dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(dates, "order_purchase_date_id").join(revenue, "order_id", "left")
        .groupBy("customer_unique_id").agg(
            F.count("*").alias("n_orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
            F.max("date").alias("last_order_date")), "people")
    measures = {"recency": F.unix_date("last_order_date").cast("bigint"), "frequency": F.col("n_orders"),
                "monetary": (F.col("revenue") * 100).cast("bigint")}
    values = people.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])))
    limits = ranked_values(values, "measure", "value", F.expr(f"transform(sequence(1, {SCORES - 1}), k -> (k * total + {SCORES - 1}) div {SCORES})"))
    ranks = {(r["measure"], r["rank"]): r["value"] for r in limits.collect()}
    last, total = people.agg(F.max("last_order_date"), F.count("*")).first()

    def score(measure: str) -> Column:
        above = [measures[measure] > ranks[measure, -(-k * total // SCORES)] for k in range(1, SCORES)] if total else []
        return sum((a.cast("int") for a in above), F.lit(1)).alias(f"{measure}_score")

    return people.select("customer_unique_id", "n_orders", "revenue", "last_order_date",
                         F.datediff(F.lit(last).cast("date"), "last_order_date").alias("recency_days"), *map(score, measures))


def products_bought_together(star: Star, block: int = 1000) -> DataFrame:
    """Every pair of products that a revenue order holds together, with how much more often than chance.

    An order holds a product once.  ``lift`` is the pair's orders times all revenue orders with items,
    divided by the orders of either product.  The products of an order are dealt into blocks of about
    ``block`` and pairs of blocks are joined apart, so that a huge order is shared out.  Columns:
    product_a (the smaller id), product_b, n_orders, n_orders_a, n_orders_b, lift.
    """
    orders = revenue_orders(star.fact_orders).select("order_id")
    baskets = staged(star.fact_order_items.select("order_id", "product_id").distinct().join(orders, "order_id", "left_semi"), "baskets")
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / block).alias("blocks"))
    total = sizes.count()
    dealt = baskets.join(sizes.join(baskets.groupBy("order_id").count().where("count > 1"), "order_id", "left_semi"), "order_id")
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("product_a"), own.alias("block_a"), every.alias("block_b"))
    right = dealt.select("order_id", F.col("product_id").alias("product_b"), own.alias("block_b"), every.alias("block_a"))
    pairs = left.join(right, ["order_id", "block_a", "block_b"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("n_orders"))
    for side in "ab":
        held = baskets.groupBy(F.col("product_id").alias(f"product_{side}")).agg(F.count("*").alias(f"n_orders_{side}"))
        pairs = pairs.join(held, f"product_{side}")
    lift = F.col("n_orders").cast("double") * total / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return pairs.select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift"))


def recommend_products(star: Star, k: int = 10, many: int = 1000) -> DataFrame:
    """The ``k`` products that each person most likely adds to what they own, from the revenue orders.

    A candidate is held by somebody's order together with a product A that the person owns, and scores the
    share of A's orders that hold it; the best A counts.  Equal scores go by product id.  Of the n products
    that a person owns, at most n - 1 stand before a candidate in A's list, so its first k + n - 1 entries
    are enough.  Only people who own more than ``many`` products are joined with whole lists, which keeps
    the lists of all others short.  Orders without a customer record count in the scores.  Columns:
    customer_unique_id, rank, product_id, score.
    """
    pairs = products_bought_together(star)
    both = F.inline(F.array(*[
        F.struct(F.col(f"product_{a}").alias("owned"), F.col(f"product_{b}").alias("product_id"),
                 (F.col("n_orders") / F.col(f"n_orders_{a}")).alias("score")) for a, b in ("ab", "ba")]))
    partners = staged(pairs.select(both), "partners")
    buyers = revenue_orders(star.fact_orders).select("order_id", "customer_id").join(
        star.dim_customers.select("customer_id", "customer_unique_id").dropna(), "customer_id")
    owned = staged(star.fact_order_items.select("order_id", "product_id").join(buyers, "order_id").select(
        "customer_unique_id", "product_id").distinct(), "owned")
    sizes = owned.groupBy("customer_unique_id").agg(F.count("*").alias("n_owned"))
    owners = owned.withColumnRenamed("product_id", "owned").join(sizes, "customer_unique_id")

    best_first = [F.desc("score"), F.col("product_id")]
    place = F.row_number().over(Window.partitionBy("owned").orderBy(*best_first))
    short = partners.withColumn("place", place).where(F.col("place") < k + many)
    offers = owners.where(F.col("n_owned") <= many).join(short, "owned").where(F.col("place") < k + F.col("n_owned")).select(
        "customer_unique_id", "product_id", "score").unionByName(
        owners.where(F.col("n_owned") > many).join(partners, "owned").select("customer_unique_id", "product_id", "score"))
    new = offers.groupBy("customer_unique_id", "product_id").agg(F.max("score").alias("score")).join(
        owned, ["customer_unique_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy(*best_first))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_unique_id", "rank", "product_id", "score")


def promise_delivery(star: Star, cutoff: str = "2023-09-01", kept: int = 90, least: int = 1000) -> DataFrame:
    """Days within which to promise each order from ``cutoff`` on, so that ``kept`` per cent arrive in time.

    The promise is the exact percentile of the days that earlier orders took on the same way, from the
    sellers' state to the customer's; where fewer than ``least`` of them arrived before the cutoff, to the
    customer's state from anywhere; and else of all.  Goods from several states are a way of their own.
    Only what is known at purchase is used.  Without any earlier delivery the promise is null.  Columns:
    order_id, promised_days.
    """
    first_day = F.lit(cutoff).cast("date")
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), F.col("date").alias("purchase_date"))
    state = F.upper(F.trim("state"))
    origins = star.fact_order_items.select("order_id", "seller_id").join(
        star.dim_sellers.select("seller_id", state.alias("origin")), "seller_id").groupBy("order_id").agg(
        F.when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise("several").alias("origin"))
    orders = star.fact_orders.join(dates, "order_purchase_date_id").join(
        star.dim_customers.select("customer_id", state.alias("goal")), "customer_id", "left").join(origins, "order_id", "left")
    # From the narrowest group to the widest; the last one holds every order.
    groups = {"way": F.concat_ws(" to ", F.coalesce("origin", F.lit("nowhere")), F.coalesce("goal", F.lit("nowhere"))),
              "goal": F.concat(F.lit("to "), F.coalesce("goal", F.lit("nowhere"))), "all": F.lit("all")}
    known = staged(orders.select("order_id", "purchase_date", F.col("order_delivered_customer_date").cast("date").alias("delivered"),
                                 F.array(*groups.values()).alias("groups")), "ways")
    past = known.where((F.col("purchase_date") < first_day) & (F.col("delivered") < first_day)).select(
        F.explode("groups").alias("group"), F.datediff("delivered", "purchase_date").alias("days"))
    limits = ranked_values(past, "group", "days", F.array(F.expr(f"({kept} * total + 99) div 100"))).where(
        (F.col("total") >= least) | (F.col("group") == "all"))
    chosen = known.where(F.col("purchase_date") >= first_day).select("order_id", F.posexplode("groups").alias("width", "group")).join(
        limits.select("group", F.col("value").alias("days")), "group", "left")
    return chosen.groupBy("order_id").agg(F.min_by("days", F.when(F.col("days").isNotNull(), F.col("width"))).alias("days")).select(
        "order_id", F.when(F.col("days") < 0, 0).otherwise(F.col("days")).cast("int").alias("promised_days"))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def freight_by_distance(star: Star, centroids: DataFrame, band_km: int = 100) -> DataFrame:
    """Freight and delivery time by distance between seller and customer, any order status.

    Places are the ``centroids`` of zip prefixes.  One row per band of ``band_km`` with items, named by its
    lower end, and one with null for items where a place is unknown.  Items are added up per order and
    seller before they are joined.  Columns: distance_from_km, n_items, avg_freight, freight_pct_of_price
    (null without any price), avg_delivery_days (over delivered items).
    """
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), F.col("date").alias("purchase_date"))
    parcels = star.fact_order_items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("n"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    orders = star.fact_orders.join(dates, "order_purchase_date_id", "left").select(
        "order_id", "customer_id", days_between("purchase_date", "order_delivered_customer_date").alias("days"))
    sellers = star.dim_sellers.select("seller_id", "zip_code_prefix").join(centroids, "zip_code_prefix", "left").select(
        "seller_id", F.col("latitude").alias("from_lat"), F.col("longitude").alias("from_lng"))
    customers = star.dim_customers.select("customer_id", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lng"))
    apart = distance_km(*map(F.col, ("from_lat", "from_lng", "to_lat", "to_lng")))
    bands = (parcels.join(orders, "order_id").join(sellers, "seller_id", "left").join(customers, "customer_id", "left")
             .groupBy((F.floor(apart / band_km) * band_km).cast("int").alias("distance_from_km"))
             .agg(F.sum("n").alias("n_items"), F.sum("price").alias("p"), F.sum("freight").alias("f"),
                  F.sum(F.col("days") * F.col("n")).alias("sd"), F.sum(F.when(F.col("days").isNotNull(), F.col("n"))).alias("nd")))
    return bands.select("distance_from_km", "n_items", exact_mean("f", "n_items").alias("avg_freight"),
                        exact_percent("f", "p").alias("freight_pct_of_price"),
                        exact_mean("sd", "nd").alias("avg_delivery_days")).orderBy(F.col("distance_from_km").asc_nulls_last())
