"""Structured Streaming jobs: landed rows and API pages processed as they arrive."""
