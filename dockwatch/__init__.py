"""dockwatch: shared-bike availability analytics on Apache Spark.

The library lands raw feed bodies, flattens them into the append-only
``stations`` and ``capacity`` tables, and derives availability series,
data-quality reports, vehicle movement and station profiles from them, in
batch or with Structured Streaming.
"""

__version__ = "0.1.0"
