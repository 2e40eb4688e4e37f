"""stratum: layered raw-to-report processing of order and product records on Spark.

Raw JSON Lines files are ingested into bronze tables with lineage, validated,
deduplicated and enriched into curated silver orders with a quarantine for
rejected rows, and aggregated into partitioned gold sales tables. Every step is
a DataFrame transformation, so Catalyst plans the work and the same code runs
on a laptop or a large cluster.
"""

__all__ = ["schemas", "session"]
