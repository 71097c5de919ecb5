"""strata: a PySpark warehouse load for CRM and ERP feeds.

Raw feeds (bronze) are cleansed into silver tables, published as a star
schema of two dimensions and one sales fact (gold), checked by data-quality
queries and summarised by analytical reports. Every step is a DataFrame
transformation, so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["session", "schemas"]
