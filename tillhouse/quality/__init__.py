"""Data quality checks, result logging, and audits for diagnosing failures."""
