"""jobtide: job-posting ingest and analytics on Spark.

Batch and Structured Streaming jobs that take job and search messages from
topics, HTTP envelopes or fetched web pages, parse and flatten them, type and
validate each record, load the curated tables without duplicates, and answer
the daily reporting queries. Every operator is a DataFrame function, so the
same code serves batch and streaming.
"""
