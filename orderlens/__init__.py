"""Order-feed quality and revenue analytics on Spark.

Raw sales-order feed lines are normalized, tagged with the quality rules
they break, split into accepted and rejected orders, priced in exact cents,
summarized, reconciled and published as one consistent report set.  Every
step is a DataFrame-to-DataFrame function, so the same code serves a table,
a folder of CSV files or a stream.
"""

from orderlens.schema import CONTENT_COLUMNS, ORDER_COLUMNS, REQUIRED_COLUMNS

__all__ = ["CONTENT_COLUMNS", "ORDER_COLUMNS", "REQUIRED_COLUMNS"]
