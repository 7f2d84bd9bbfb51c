"""rareflow: rare-event analytics on labelled card transactions, built on Spark.

The package is a set of DataFrame -> DataFrame operators (``rareflow.operators``),
column expressions (``rareflow.functions``), readers and writers for the raw,
bronze, silver and gold layers (``rareflow.sources``), batch jobs that chain
them (``rareflow.plans``) and Structured Streaming jobs (``rareflow.streaming``).
"""

__version__ = "0.1.0"
