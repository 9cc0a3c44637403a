"""Structured Streaming queries. Each takes a stream, then starts and returns a query that maintains a stored table.

None of them uses a watermark: duplicates and late rows are handled correctly however late they arrive, so
the results do not depend on row order or micro-batch boundaries.
"""
