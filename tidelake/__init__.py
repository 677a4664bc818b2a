"""tidelake: warehouse and lakehouse jobs as composable Spark DataFrame operators.

Layers
------
sources    readers and writers: Parquet tables, CSV landing files, JDBC, paged HTTP APIs
functions  column expressions: text cleaning, parsing, date keys, money and pricing rules
operators  table-level building blocks: joins, windows, aggregates, set operations,
           merges and change capture, slowly changing dimensions, hierarchies,
           snapshots, physical layout and data-quality checks
plans      end-to-end jobs of the commerce, equipment-rental and hotel domains
streaming  Structured Streaming forms of the incremental merge and running revenue
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
