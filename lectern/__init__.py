"""lectern: court-opinion corpus preparation and topic analytics on Spark.

The package turns landed search pages and fetched opinion bodies into a
clean corpus, builds token tables, fits and scores LDA topic models, merges
similar topics and labels every document with its strongest themes.  All
work is expressed with DataFrames so that Catalyst plans it and Spark
partitions it.

Layout:
    sources    readers and writers (Parquet tables, CSV, JSON records, stores)
    functions  column expressions (tokens, markup, JSON text, key cleaning)
    operators  DataFrame -> DataFrame building blocks
    streaming  incremental jobs on Structured Streaming
    plans      end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"
