"""tillroll: retail invoice-line analytics on Apache Spark.

The package loads delivered transaction files into a raw table, cleans them into a
typed fact table, publishes sales marts by country, month, customer and product,
and answers the sales dashboard's questions, all as Spark DataFrame plans.

Layout:

- ``sources``    readers for delivered files, the Parquet tables and the catalog
- ``functions``  column expressions (date parsing, money, formatting)
- ``operators``  DataFrame -> DataFrame transformations (cleaning, marts, dashboard,
                 data quality, segmentation, baskets, sketches)
- ``plans``      jobs that write tables: publish, incremental merges, export
- ``streaming``  Structured Streaming ingestion of arriving files
- ``jobs``       one function per query, taking (spark, folder of Parquet tables)
"""

__version__ = "0.1.0"
