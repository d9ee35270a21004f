"""Spark-native retail price analytics.

Turns stored listing pages, card texts and product API responses into a
product catalog and a change-only price history, and computes reports from
that history: top deals, watchlist hits, price changes with misleading-sale
flags, sale-share trends, price timelines and per-subscriber digests.

Every operator is a function from DataFrames to a DataFrame.  Modules:

* ``sources``   typed scans of stored tables, card and page parsing, API bodies
* ``functions`` column expressions shared by operators (money, ordering, text)
* ``operators`` catalog, history and report operators
* ``plans``     jobs over a table folder: import, ingest, reports, outbox
* ``streaming`` Structured Streaming versions of ingest and alerts
"""
