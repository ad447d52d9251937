"""Readers and writers: input tables, page extraction, stores, the request log, staging."""
