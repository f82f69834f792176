"""Incident analytics on Spark: ingest raw crime, census and income tables and answer questions over them."""
