"""Streaming jobs: current state, classification and running totals over arriving records."""
