"""Composed jobs: pipeline stages, runnable jobs, ingestion, serving and forest releases,
and the SQL statements the tests compare them with."""
