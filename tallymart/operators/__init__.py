"""DataFrame transformations shared by marts and reports.

To tolerate skew, none of them sends all rows of a key to one task. Rows are pre-aggregated before
a shuffle, and window sizes are always bounded by the calendar or by a range partition.
"""
