"""Lightweight statistical models of case records for care planning."""
