"""turnstile: membership, billing, scheduling and attendance jobs for clubs, on Spark.

The library computes a club's reports for every member at once, applies logged
API commands (sign-ups, purchases, bookings, check-ins, erasures...) as bulk
jobs that yield new table snapshots, audits data quality, and keeps presence,
seats and rate limits current on streams.

Layout:

* ``turnstile.sources``   - declared schemas, table scans, the command log, snapshot sinks
* ``turnstile.functions`` - column expressions and order-preserving distributed ranks
* ``turnstile.operators`` - the DataFrame jobs themselves, one function per report or command
* ``turnstile.plans``     - ready-to-run jobs of ``(spark, folder)`` with the default parameters
* ``turnstile.streaming`` - Structured Streaming versions of the stateful jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
