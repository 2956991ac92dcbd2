"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark: it would drop purchases that arrive months late, and a single bad date
could advance it by decades. Running totals are therefore kept in the output tables rather than in
streaming state, which could never be evicted. Each micro-batch adds only its own partial
aggregates.
"""
