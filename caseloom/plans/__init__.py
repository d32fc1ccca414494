"""Batch jobs. Each reads tracker tables from one location and commits its results to another."""
