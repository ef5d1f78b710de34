"""Structured Streaming jobs: dump lines, rank files, table changes and search
requests processed as they land, with restart-safe progress."""
