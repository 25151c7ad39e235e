"""ledgerlens: Spark-native analytics for financial indicator panels and bank risk.

The library works on an (entity, period) panel of financial-development
indicators and on bank-risk record tables.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans each job as a whole: profiling,
cleaning, imputation and scaling of sparse panels; composite indices, window
features and rule-based risk scores; upserts of facts and risk profiles from
batches or arriving files; dashboard aggregates; MLlib training, validation
and stress tests; and credit, market, operational and liquidity measures.

Subpackages
-----------
sources    readers, writers and upserts (Parquet, CSV, JSON, workbooks)
functions  column expressions: row means, scores, labels, statistics
operators  DataFrame -> DataFrame transformations and aggregates
models     MLlib feature assembly, training, validation and stress tests
risk       credit, market, operational, liquidity and capital measures
streaming  file-stream incremental refresh of the facts table
plans      named jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
