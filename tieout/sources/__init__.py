"""Readers and writers: feeds, landed CSV lines, CSV files and the warehouse."""
