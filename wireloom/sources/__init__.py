"""Readers and writers for captures, CSV files and stored tables."""
