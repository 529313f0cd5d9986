"""tezgah: order analytics for marketplaces on Apache Spark.

The package turns raw order lines and a product catalogue into per-product sales
figures, price-change histories and operational reports.  Every calculation is a
plain function from DataFrames to a DataFrame, so Catalyst sees one declarative
plan and can push filters into the scans, prune columns and pick join strategies.

Subpackages:

- ``sources``   readers and writers (Parquet tables, JSON Lines, the raw JSON feed, CSV)
- ``functions`` reusable column expressions (status tests, day keys, order times)
- ``operators`` the calculations themselves
- ``plans``     runnable jobs and queries over a folder of tables
- ``streaming`` Structured Streaming versions of the feed-driven calculations
"""

__version__ = "0.1.0"
