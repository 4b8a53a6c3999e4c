"""stockroom: inventory analytics on Spark.

Raw operational tables (products, suppliers, warehouses, customers, orders, order
lines, shipments, returns, stock snapshots, stock levels, stock movements and
purchase orders) are landed in Bronze, validated and cleansed into Silver, and
shaped into a Gold star schema of dimensions, facts and summaries. Reports,
data-quality metrics and table upkeep jobs run over those layers.

Every transform is a function from DataFrames to a DataFrame; only the jobs in
``stockroom.plans`` trigger actions or write tables.
"""

from stockroom.context import RunContext

__all__ = ["RunContext"]
