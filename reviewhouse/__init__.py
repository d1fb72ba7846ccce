"""reviewhouse: a Spark-native review and product-catalogue warehouse.

The package turns two raw inputs -- product metadata as lenient JSON lines and
product reviews -- into a star schema (a review fact table with product,
reviewer, category and price-bucket dimensions), and computes reports,
validations and analyses over it. Everything is expressed with the DataFrame
API so that Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (rating, dates, paths).
* ``sources``    -- readers and writers: JSON lines, CSV, text shards, tables.
* ``operators``  -- ``DataFrame -> DataFrame`` transformations.
* ``plans``      -- ready-made queries and jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming versions of the loads and counters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
