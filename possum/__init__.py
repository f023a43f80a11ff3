"""possum: point-of-sale facts and reports on Apache Spark.

The package turns raw point-of-sale exports (order headers, order lines and a
product master) into an order fact, an item fact and a reconciliation of the
two, plus the reports, extracts and streaming jobs a data team runs on top of
them. Every job is a composition of DataFrame operators built from Spark's
built-in functions, so Catalyst plans it and executors run it without Python
in the hot path.

Layout:

* ``possum.sources``   - declared schemas, validated reads, extracts, publishing
* ``possum.functions`` - column-level helpers (JSON arrays, calendar keys, variants)
* ``possum.operators`` - DataFrame -> DataFrame building blocks
* ``possum.plans``     - jobs taking ``(spark, location)`` and returning a DataFrame
* ``possum.streaming`` - Structured Streaming jobs over the same exports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
