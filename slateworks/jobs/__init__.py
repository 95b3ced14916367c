"""Batch job entry points that read from and write to caller-supplied locations."""
