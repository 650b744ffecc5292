"""Structured Streaming jobs that update warehouse tables as files arrive.

Sales can arrive up to a year late and must still be counted, so no job sets a watermark. Each job can be stopped at
any point and restarted without losing or duplicating rows.
"""
