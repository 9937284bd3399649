"""Structured Streaming jobs that incrementally update a store's tables.

Phones can upload weeks or months late and late data must still be included, so no job sets a watermark.
"""
