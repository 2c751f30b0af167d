"""shelfstat: weekly retail sales analytics on PySpark.

The library loads a store chain's weekly department sales, its store list and
weekly regional store features into typed DataFrames, builds the chain's
standard sales reports and their follow-up queries, runs data-quality,
window, approximate and model-based analyses over them, and publishes results
as CSV, Parquet, ORC and partitioned Parquet. Every function is lazy: it takes
and returns DataFrames and leaves planning to Catalyst, so the same code runs
on a laptop or a cluster.

Subpackages:
    functions  -- column expressions: text parsing, calendar parts, arithmetic
    sources    -- readers for the source tables and raw delivery lines
    operators  -- joins, aggregations, versioning, windows, approximations, checks
    plans      -- the reports, follow-ups and jobs, one function per query
    sinks      -- writers for the published layouts
    streaming  -- Structured Streaming versions of ingestion and upkeep jobs
    models     -- regression, clustering, seasonal fitting and forecasting
"""

__version__ = "0.1.0"
