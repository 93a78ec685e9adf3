"""saldo: bank ledger analytics on Spark.

Loads raw ledger extracts (postings, balance snapshots, versioned accounts,
currencies, exchange rates and the chart of ledger accounts), builds daily
turnover and balance marts with point-in-time currency conversion, rolls them
up into the monthly Form 101 turnover sheet, and exports and re-imports that
report.  Every step is a DataFrame transformation over whole date ranges.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
