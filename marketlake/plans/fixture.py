"""A small, complete landing cut out of a large one, to try the whole chain on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranked import ranked_values
from marketlake.session import staged
from marketlake.sources.tablestore import TableStore


def draw_people(raw_customers: DataFrame, one_in: int, seed: int) -> DataFrame:
    """One in ``one_in`` people, rounded up, at random: one column, customer_unique_id.

    The same people and seed give the same draw, in whatever order the rows come: the people with the
    smallest hashes are drawn, up to the exact rank that the number asks for.
    """
    # 62 bits, so that differences between hashes stay whole numbers of 64.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "customer_unique_id"), 2)
    people = staged(raw_customers.select("customer_unique_id").dropna().distinct().select(
        "customer_unique_id", place.alias("place"), F.lit(0).alias("draw")), "people")
    last = ranked_values(people, "draw", "place", F.array(F.ceil(F.col("total") / one_in))).first()
    if last is None:
        return people.select("customer_unique_id")
    before = people.where(F.col("place") < last["value"])
    ties = people.where(F.col("place") == last["value"]).orderBy("customer_unique_id").limit(last["rank"] - before.count())
    return before.unionByName(ties).select("customer_unique_id")


def cut_fixture(raw, store: TableStore, one_in: int = 100, seed: int = 1) -> DataFrame:
    """Publish the nine raw tables with all that some people's rows refer to, and nothing else.

    Every row comes unchanged, with its repeats and other versions: all rows of the drawn people's
    customer records, their orders with items, payments and reviews, the products and sellers of those
    items, the places of those customers and sellers, and all category names.  Returns one row per
    published row that has an arrival number: table_name, ingest_seq.
    """
    def keep(table: str, column: str, wanted: DataFrame) -> DataFrame:
        """Publish the rows of a raw table whose ``column`` is among the ``wanted`` values."""
        values = wanted.toDF("_wanted").distinct()
        store.publish(table, raw[table].join(values, F.col(column) == F.col("_wanted"), "left_semi"))
        return store.read(table)

    drawn = raw["raw_customers"].join(draw_people(raw["raw_customers"], one_in, seed), "customer_unique_id", "left_semi")
    kept = {"raw_customers": keep("raw_customers", "customer_id", drawn.select("customer_id"))}
    orders = kept["raw_orders"] = keep("raw_orders", "customer_id", kept["raw_customers"].select("customer_id"))
    for table in ("raw_order_items", "raw_order_payments", "raw_order_reviews"):
        kept[table] = keep(table, "order_id", orders.select("order_id"))
    for table, column in (("raw_products", "product_id"), ("raw_sellers", "seller_id")):
        kept[table] = keep(table, column, kept["raw_order_items"].select(column))
    keep("raw_geolocation", "geolocation_zip_code_prefix", kept["raw_customers"].select("customer_zip_code_prefix").union(
        kept["raw_sellers"].select("seller_zip_code_prefix")))
    store.publish("raw_category_translation", raw["raw_category_translation"])
    kept["raw_category_translation"] = store.read("raw_category_translation")
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(table).alias("table_name"), F.col("_ingest_seq").alias("ingest_seq")) for table, df in kept.items()])
