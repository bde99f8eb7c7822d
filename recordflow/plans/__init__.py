"""Batch jobs over the roster workload, each taking the session and the folder holding the tables."""
