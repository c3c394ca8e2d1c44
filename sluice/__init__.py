"""sluice: ingestion and text-analytics jobs on Spark DataFrames and Structured Streaming.

Every operator is a plain function over DataFrames (composable with ``df.transform``); the
end-to-end jobs in :mod:`sluice.plans` and :mod:`sluice.streaming` wire them to sources and
sinks.  Failures travel as data in a nullable ``error`` column and are routed to dead-letter
tables instead of stopping a load.
"""

__version__ = "0.1.0"
