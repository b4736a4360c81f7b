"""Structured Streaming jobs that incrementally update store tables while a crawl runs.

No job uses a watermark: late rows are always processed, and title deduplication never expires.
"""
