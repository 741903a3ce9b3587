"""Dashboard views: the revenue plans over every order status, published as views.

Unlike the metrics, the views do not exclude canceled or unavailable orders;
the category view does not join orders at all (items of unknown orders count)
and has no limit.

:func:`publish_dashboard` creates them in the catalog as SQL over the names of the
released star tables, so they outlive the session and follow every later load.
:func:`publish_views` registers the same results as temporary views over any star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.constraints import union_all
from marketlake.plans import metrics
from marketlake.plans.star import Star

VIEW_NAMES = ("vw_monthly_revenue", "vw_category_revenue", "vw_state_revenue", "vw_order_funnel")


def vw_monthly_revenue(star: Star) -> DataFrame:
    return metrics.monthly_revenue(star, exclude=False)


def vw_category_revenue(star: Star) -> DataFrame:
    return metrics.category_revenue(star, exclude=False, limit=None)


def vw_state_revenue(star: Star) -> DataFrame:
    return metrics.state_revenue(star, exclude=False)


def vw_order_funnel(star: Star) -> DataFrame:
    return metrics.funnel_stages(star)


def view_frames(star: Star) -> dict[str, DataFrame]:
    return {
        "vw_monthly_revenue": vw_monthly_revenue(star),
        "vw_category_revenue": vw_category_revenue(star),
        "vw_state_revenue": vw_state_revenue(star),
        "vw_order_funnel": vw_order_funnel(star),
    }


def publish_views(star: Star) -> list[str]:
    """Create or replace the four dashboard views; returns their names."""
    for name, df in view_frames(star).items():
        df.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def publish_view(star: Star, name: str) -> DataFrame:
    """Create or replace one dashboard view and return it as read through the catalog."""
    df = view_frames(star)[name]
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _rounded_mean(total: str, count: str) -> str:
    """SQL for a mean of cents rounded once, halves away from zero."""
    return f"CAST(sign({total}) * ((200 * abs({total}) + {count}) div (2 * {count})) / 100 AS DECIMAL(22,2))"


#: The views over the star tables of the namespace ``{star}``.  Items are summed per order or product
#: before they are joined.
DASHBOARD_SQL = {
    "vw_monthly_revenue": """
        SELECT d.year_month AS order_month, count(*) AS num_orders,
               CAST(sum(i.price) AS DECIMAL(22,2)) AS product_revenue,
               CAST(sum(i.price + i.freight) AS DECIMAL(22,2)) AS total_revenue
        FROM (SELECT order_id, sum(price) AS price, sum(freight_value) AS freight
              FROM {star}.fact_order_items GROUP BY order_id) i
        JOIN {star}.fact_orders o ON o.order_id = i.order_id
        JOIN {star}.dim_date d ON d.date_id = o.order_purchase_date_id
        GROUP BY d.year_month ORDER BY order_month""",
    "vw_category_revenue": """
        SELECT product_category_name_english, items_sold, CAST(revenue AS DECIMAL(22,2)) AS category_revenue,
               """ + _rounded_mean("revenue", "items_sold") + """ AS avg_item_price
        FROM (SELECT p.product_category_name_english, sum(i.n) AS items_sold, sum(i.price) AS revenue
              FROM (SELECT product_id, count(*) AS n, sum(price) AS price
                    FROM {star}.fact_order_items GROUP BY product_id) i
              JOIN {star}.dim_products p ON p.product_id = i.product_id
              GROUP BY p.product_category_name_english)
        ORDER BY category_revenue DESC, product_category_name_english""",
    "vw_state_revenue": """
        SELECT state, num_orders, CAST(revenue AS DECIMAL(22,2)) AS state_revenue,
               """ + _rounded_mean("revenue", "num_orders") + """ AS revenue_per_order
        FROM (SELECT c.state, count(*) AS num_orders, sum(i.price) AS revenue
              FROM (SELECT order_id, sum(price) AS price FROM {star}.fact_order_items GROUP BY order_id) i
              JOIN {star}.fact_orders o ON o.order_id = i.order_id
              JOIN {star}.dim_customers c ON c.customer_id = o.customer_id
              GROUP BY c.state)
        ORDER BY state_revenue DESC, state""",
    "vw_order_funnel": """
        SELECT stack(4, 'approved', approved, 'shipped', shipped, 'delivered', delivered, 'canceled', canceled) AS (stage, n)
        FROM (SELECT count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS shipped,
                     count(order_delivered_customer_date) AS delivered, count_if(order_status = 'canceled') AS canceled
              FROM {star}.fact_orders)""",
}
#: The column of each view that adds up to its total.
TOTALS = {"vw_monthly_revenue": "product_revenue", "vw_category_revenue": "category_revenue",
          "vw_state_revenue": "state_revenue", "vw_order_funnel": "n"}


def publish_dashboard(spark: SparkSession, star_namespace: str, namespace: str | None = None) -> None:
    """Create or replace the four views in the catalog, in the star's namespace unless another is given.

    They read whatever the star's names stand for when they are queried, from any session.
    """
    for name, sql in DASHBOARD_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace or star_namespace}`.`{name}` AS {sql.format(star=f'`{star_namespace}`')}")


def dashboard_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows and total of each published view: view_name, n_rows, total.  An empty view has total 0."""
    return union_all(
        spark.table(f"`{namespace}`.`{name}`").agg(
            F.lit(name).alias("view_name"), F.count("*").alias("n_rows"),
            F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)").alias("total"))
        for name, column in TOTALS.items())
