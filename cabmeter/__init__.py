"""cabmeter: taxi trip analytics on Spark.

Enrich trip tables with distance, duration, rate class and fare; summarise
completed trips by route (pickup borough, dropoff borough); keep that
summary current through incremental batch runs or Structured Streaming;
and generate repeatable synthetic trip tables of any size.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can prune columns, push filters into
the scan and plan partial aggregation before any shuffle.
"""

__version__ = "0.1.0"
