"""Table sources and sinks: CSV deliveries, snapshot folders, the warehouse and scratch space."""
