"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs
whose purpose includes a write perform it, into a fresh folder under the
session's shared checkpoint folder, and return what a reader of the written
data sees."""
