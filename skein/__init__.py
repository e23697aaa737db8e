"""skein: load, lay out and analyse forum archive dumps with Spark.

Submodules:

- ``skein.functions``: column functions and table profiles (``ColumnSpec``).
- ``skein.sources``: archive listing and reading, line parsing, data folders.
- ``skein.operators``: analyst queries (activity, lookups, threads, graphs).
- ``skein.plans``: dataset jobs (loads, ledger, layout, publish, exports).
- ``skein.streaming``: continuous ingestion and running counts.
"""

__version__ = "0.1.0"
