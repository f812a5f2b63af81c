"""A Spark warehouse for corporate financial statements.

Filings arrive as tab-separated files, are cleaned and normalised into seven Parquet tables, and
are then queried, audited and analysed. ``python -m ledgerloom jobs`` lists the available jobs.
"""

__version__ = "0.1.0"
