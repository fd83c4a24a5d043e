"""cleanfold: table preparation and profiling on Spark DataFrames.

Load a table, profile it and check its quality, repair missing values and
outliers, clean text and dates, scale and encode features, derive columns
with formulas and SQL, compute the tables behind common charts, keep a
version history, and run reusable cleaning pipelines - all as DataFrame
operations that Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"
