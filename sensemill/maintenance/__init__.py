"""Maintenance jobs that rewrite existing data in a store."""
