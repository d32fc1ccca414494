"""Derived fields, audits and reports over longitudinal case records, on Apache Spark."""
