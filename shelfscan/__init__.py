"""shelfscan: Spark jobs for the exports of a shopping-rewards app.

Receipt, user and brand documents are normalised into six flat tables
(users, brands, receipts, purchases, items, rewards) and reported on: top
brands per month, barcode coverage, data-quality checks, approximate
statistics, product clusters, simple models and streaming upkeep.  Every job
is a lazy DataFrame plan built from built-in Spark functions.
"""

__version__ = "0.1.0"
