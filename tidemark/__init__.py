"""tidemark: market-data, index-report, yearly-sheet and hiring analytics on Spark.

Every job is a plain function over DataFrames.  Sources parse landed files,
operators are DataFrame-in/DataFrame-out building blocks, plans compose them
into the named jobs, and streaming runs the file-arrival flows.
"""

__version__ = "0.1.0"
