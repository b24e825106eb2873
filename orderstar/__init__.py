"""orderstar: a sales warehouse built from Spark DataFrame operators.

The package turns an order-entry system's tables into a star schema, keeps
Type 2 history for its dimensions, applies change-data-capture feeds to a
versioned sales fact (in batch or with Structured Streaming), checks and
reconciles the results with exact decimal arithmetic, and answers the sales,
product, customer and employee reporting queries of a dashboard.

Layout:

- ``sources``: reading source tables, writing warehouse tables.
- ``functions``: column expressions (text cleaning, money, hashing, dates).
- ``operators``: DataFrame-to-DataFrame building blocks (keys, dimensions,
  lookups, the fact, SCD2 history, change capture, checks, reports).
- ``plans``: end-to-end jobs over a folder of source tables.
- ``streaming``: the same jobs as resumable Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
