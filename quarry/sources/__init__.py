"""Scans and sinks: tables, text and JSON files, delivered rating feeds and stores."""
