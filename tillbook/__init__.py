"""Tillbook maintains an online shop's sales ledger on Spark.

Transactions arrive as JSON messages and may be resent with corrections. Tillbook stores the
latest version of each, updates sales totals to reflect the corrections, and reports on both.
"""

__version__ = "0.1.0"
