"""snapmart: a Spark-native warehouse for daily snapshots of event listings.

The library turns paged JSON listings into CSV snapshots, types and validates
those snapshots, keeps a type-2 history of every listing, builds a star schema
with dense surrogate keys and answers reporting questions over it.  Every step
is a DataFrame transformation, so Catalyst plans it and Spark distributes it.

Layout:

- ``schemas``     column lists and Spark schemas of every table
- ``session``     session settings and the shared work folder
- ``functions``   column expressions (typing rules, calendar weeks, text, geo)
- ``sources``     readers and writers: tables, landed files, pages, CSV snapshots
- ``operators``   DataFrame -> DataFrame building blocks (merge, keys, star, ...)
- ``plans``       jobs and reports taking ``(spark, root)``; ``root`` is the
                  folder holding the input tables
- ``streaming``   Structured Streaming jobs over a landing folder
"""

__all__ = ["schemas", "session"]
