"""emporia: online-shop analytics and order processing as Spark jobs.

The package turns a shop's raw table exports and its API request log into
validated snapshots, priced orders, stock allocations, carts, sessions,
search results and reports. Every job is a DataFrame plan over whole tables
(or a Structured Streaming query over the log), so the same code runs on a
laptop and on a cluster.

Layout:
    sources/    declared schemas, table loading, snapshot publishing
    functions/  reusable Column expressions (normalisation, coupons, tokens)
    operators/  the business rules, DataFrame in -> DataFrame out
    plans/      ready-made jobs taking (spark, data_root)
    streaming/  Structured Streaming twins of the batch jobs
"""

__version__ = "0.1.0"
