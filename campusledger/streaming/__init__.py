"""Structured Streaming jobs: the drop folder as arriving files, receipts as arriving rows."""
