"""Readers and writers: stored tables, CSV files, archives, landing and staging."""
