"""Batch jobs that wire plans to their sources and sinks. Each job is safe to rerun."""
