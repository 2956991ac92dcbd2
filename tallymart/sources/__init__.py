"""Readers, writers and stored tables. Paths can be on any filesystem that Spark can access."""
