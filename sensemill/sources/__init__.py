"""Readers and writers for phone uploads, CSV files, the study store and external databases."""
