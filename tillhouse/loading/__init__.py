"""Ingest CSV files into staging tables and load them into the star schema."""
