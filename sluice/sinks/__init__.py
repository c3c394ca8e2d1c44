"""Sinks: text folders, append-only tables, dead-letter tables, file copies and push delivery."""
