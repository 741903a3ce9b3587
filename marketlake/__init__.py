"""Marketplace order analytics on Spark.

The library lands raw marketplace order data, profiles and cleans it, loads a
star schema of four dimensions and three facts through validated, repeatable
upserts, and computes revenue, category, regional, fulfilment, delivery,
repeat-customer, payment and freight metrics with dashboard views and
data-quality checks.  Every job is a DataFrame plan; nothing is collected to
the driver except one-row verdicts and bounded summaries.

Subpackages:

* ``functions``  column expressions (timestamp parsing, day keys, cents, NaN)
* ``sources``    raw table reads, CSV landing, API feed parsing, table store
* ``operators``  keyed dedupe, upsert, conformance, constraint checks, profiles
* ``plans``      cleaning, star build and load, metrics, views, verification
* ``streaming``  continuous upsert of arriving order rows
"""

__version__ = "0.1.0"
