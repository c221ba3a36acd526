"""Batch jobs that load feeds and keep the warehouse up to date."""
