"""Job-market analytics on Spark.

Turns saved listing pages of Vietnamese IT job boards into typed postings,
keeps a stored posting history, publishes postings and salary reports as
messages, maintains running reports with Structured Streaming, upserts daily
report snapshots and renders a daily digest of the best-paid jobs.
"""

__version__ = "0.1.0"
