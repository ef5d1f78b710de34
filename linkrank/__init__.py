"""linkrank: link analysis and keyword search over wiki-style page dumps, on Spark.

The library turns raw page dumps into a resolved link graph, scores pages with
PageRank, builds an inverted index, keeps ranks and postings in keyed Parquet
tables and answers keyword searches. Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
