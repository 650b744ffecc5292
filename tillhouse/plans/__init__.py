"""Warehouse-level jobs that run ingestion, loads and checks as a sequence of separately committed steps."""
