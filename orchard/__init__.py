"""Spark jobs for an online fruit shop's data.

The package turns the shop's tables (catalogue, accounts, orders, carts,
messages) and its command logs (cart syncs, checkouts, cart edits, catalogue
changes, message posts, assistant calls) into reports and new table
snapshots. Every job is a DataFrame plan over whole tables:

* ``sources``   typed table scans, JSON decoding of cart and order bodies, writers
* ``functions`` column expressions shared by the jobs (text cleaning, number
                parsing, local time labels) and skew-safe building blocks
* ``operators`` the shop's rules as DataFrame -> DataFrame functions
* ``plans``     runnable jobs: read a table folder, run operators, write outputs
* ``streaming`` Structured Streaming versions of the live jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
