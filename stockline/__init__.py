"""Order-allocation analytics on Spark.

The package types and validates supplier, product, stock, order and order-line
tables, publishes them with ownership guards and read-back checks, reports open
orders that lack allocated stock, applies stock receipts (in batch or as a
stream) and answers the same questions by traversing a property graph bound to
the tables. Every job is a Spark DataFrame plan; only small verdicts reach the
driver.
"""

from stockline.spec import DATASET_TABLES, RAW_TABLES, TABLES
from stockline.functions.window import DEFAULT_WINDOW, Window

__all__ = ["DATASET_TABLES", "RAW_TABLES", "TABLES", "DEFAULT_WINDOW", "Window"]
