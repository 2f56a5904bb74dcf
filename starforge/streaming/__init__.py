"""Structured Streaming versions of the loads: fact append, dimension upserts, current
order headers and running daily totals."""
