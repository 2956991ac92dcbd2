"""Marts and reports. Each plan takes DataFrames and returns one; jobs handle reads and writes."""
