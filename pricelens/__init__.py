"""pricelens: competitor price analytics on Apache Spark.

The library turns landed marketplace responses (search results, product
details, category catalogs and shop pages) into typed daily snapshots, matches
competitor listings to an own catalog, and reports offers priced below cost.
Every operator is a DataFrame -> DataFrame transformation built from native
Spark expressions so that Catalyst can prune, push down and plan it.
"""

__all__ = ["session"]
