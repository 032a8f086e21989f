"""Scans and sinks: declared-schema reads of landed data, and table writes."""
