"""kasaflow: retail receipt-line ETL and analytics on Apache Spark.

Staging lines (one row per receipt line) are validated, normalised into a
star of stores, salespeople, customers, brands, categories, items, receipts
and receipt lines with dense integer keys, and summarised into a purchases
fact table with daily marts.  Every step is a ``DataFrame -> DataFrame``
function; I/O lives in :mod:`kasaflow.sources`, whole jobs in
:mod:`kasaflow.plans` and continuous variants in :mod:`kasaflow.streaming`.
"""

__version__ = "0.1.0"
