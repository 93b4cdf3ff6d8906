"""featherlens: turn image collections and model outputs into typed, queryable feature tables on Spark.

Operators take and return DataFrames (or Columns) and never create or stop a session.
`featherlens.jobs` binds them to a directory of input tables.
"""

__version__ = "0.1.0"
