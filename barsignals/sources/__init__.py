"""Typed scans of the landed tables and the per-stock bar store."""
