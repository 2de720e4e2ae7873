"""matchlake: football tournament analytics on Spark.

Raw competition, match and event feeds are conformed into a Parquet lake,
modelled as shared dimensions plus event, match and player facts, and
answered with reporting and dashboard queries. Every step is a DataFrame
transformation that Spark plans and distributes; see README.md.
"""

__all__ = ["schemas"]
