"""Readers and writers: landed pages, stages, CSV files, tables and databases."""
