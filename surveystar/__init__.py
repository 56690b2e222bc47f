"""surveystar: turn wide survey exports into an analysis-ready star schema on Spark.

The package screens responses, parses dirty numbers, converts pay against an exchange-rate
snapshot, counts and explodes multi-select answers, and builds fact, dimension and bridge
tables, in batch or incrementally, with built-in DataFrame and Structured Streaming operations.
"""

__version__ = "0.1.0"
