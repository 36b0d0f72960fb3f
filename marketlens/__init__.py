"""marketlens: marketplace search listings as Spark jobs.

Saved searches are fetched page by page per market, each response lands as raw
JSON, products are archived as raw documents, a cleaned snapshot is loaded into
a warehouse table, and reports (ratings per country, lowest price per product
model, ...) are built on top. Every step is a DataFrame transformation, so one
plan handles any number of markets and runs unchanged from a laptop to a cluster.

Layout:

- ``functions``: Column expressions (money and numeral parsing, float reading,
  JSON field access, title text rules).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``sources``: reading and writing tables (landing zone, archive, warehouse,
  JSON Lines, the remote search service).
- ``plans``: whole jobs over a folder of tables, ``job(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
