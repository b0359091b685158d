"""navspark: fund NAV and benchmark analytics on Spark.

Typed warehouse tables are built from landed NAV feeds, index bars and index
quotes; they are kept current by upserts, date replacement and backfills,
each fund is mapped to a benchmark by name rules, and returns are computed and
compared with the benchmark. Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
