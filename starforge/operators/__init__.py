"""Reusable DataFrame operators: joins, upserts, surrogate keys, dedup and sketches."""
