"""Training analytics on Spark.

A lake for a strength-training tracker, built as Spark jobs: change-log
ingestion into bronze, latest-per-key silver models, a gold star schema,
analytics and exports, training logic (records, prescriptions, plate
loading), bulk request application, data-quality tests and streaming jobs.

Every operator is a function from DataFrames to a DataFrame; I/O happens only
in :mod:`liftlake.sources` and :mod:`liftlake.plans`.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
