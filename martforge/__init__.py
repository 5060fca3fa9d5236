"""martforge: customer and sales analytics on Spark.

The library turns raw member, order, store and product tables into data marts,
reconciles those marts with their sources, and computes buyer profiles, value
tiers, retention, purchase cycles, running purchase histories and product growth
rankings.  Every analysis is a function from DataFrames to a DataFrame built from
Spark's own operators, so Catalyst plans it and the cluster runs it.

Layout:

* ``sources``   - declared table schemas, readers and stored-table helpers
* ``functions`` - reusable column expressions (text, dates, bands, money)
* ``operators`` - composite operators Spark lacks as one call (skew-proof
  ordered running aggregates, NULL-aware NOT IN, single-valued lookups, ...)
* ``plans``     - the analyses and the jobs that run them over a table folder
* ``streaming`` - Structured Streaming jobs over the order feed
"""

__version__ = "0.1.0"
