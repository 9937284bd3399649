"""Idempotent ingestion jobs for a study store. Each can be interrupted and rerun without losing or duplicating rows."""
