"""Reports on the star schema. Each takes `Tables` and returns a DataFrame.

Reports include inactive products and sales that fail quality checks. Strings are compared exactly because loads
standardise each label's spelling, and row counts need no deduplication because sale IDs are unique.
"""
