"""Readers of the input tables and catalogue deliveries, and the stored-table and record sinks."""
