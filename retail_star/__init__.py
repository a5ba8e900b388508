"""Retail star-schema warehouse on Spark.

Turns landed retail feed files (customers, products, stores, orders and order
lines) into a type-2 star schema and answers sales questions over it.  Every
step is a DataFrame transformation: files are routed and validated, dimension
history is derived with windows over arrival order, the order-line fact is
built with joins, and reports are grouped aggregates.
"""

__all__ = ["specs", "session"]
