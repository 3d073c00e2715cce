"""salesmart: a PySpark sales analytics lakehouse.

Raw CSV-style feeds become a clean star schema (silver), curated marts (gold),
business measures with time intelligence, role-based views, statistics and
segmentation, inventory and operational-feed jobs, in batch or with
Structured Streaming. Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
