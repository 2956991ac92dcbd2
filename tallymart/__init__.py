"""Monthly customer marts, retail reports and word statistics on Apache Spark.

The package is organised in layers:

- ``functions``: column expressions that parse raw values.
- ``operators``: reusable DataFrame transformations.
- ``plans``: marts and reports, defined as DataFrame transformations.
- ``sources``: file and table I/O.
- ``jobs`` and ``streaming``: plans wired to their sources and sinks.
- ``models``: models trained on purchases and text.
- ``queries``: predefined queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"
