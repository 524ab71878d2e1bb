"""bazaarlens: order analytics for a retail shop, as Spark DataFrame jobs.

Reports take the shop tables (customers, products, order headers, order
lines, status updates and city tiers) and return lazy DataFrames built
only from Spark's built-in operators, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
