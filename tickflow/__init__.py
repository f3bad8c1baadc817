"""tickflow: market-trade feed ingest and analytics on Apache Spark.

The library splits landed feed frames into trade messages, decodes topic
records into typed trade rows, loads them into keyed tables with
replay-safe delivery, and runs the audit and analytics jobs a market-data
team needs on top of those tables. Every transform is a DataFrame function
made of Spark built-in expressions, so the same code runs in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
