"""Readers and writers: input tables, CSV files, stored models and results."""
