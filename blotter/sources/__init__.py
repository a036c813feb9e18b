"""Readers that turn stored rows and export lines into the canonical
incident table."""

from blotter.sources.reports import CANONICAL_COLUMNS, load_incidents, read_incidents

__all__ = ["CANONICAL_COLUMNS", "load_incidents", "read_incidents"]
