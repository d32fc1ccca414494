"""Cluster plumbing shared by all jobs: sessions, shared storage, concurrent actions and hot keys."""
