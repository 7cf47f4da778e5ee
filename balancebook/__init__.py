"""balancebook: accounting ledgers and trial balances as Spark DataFrame jobs.

Journal lines, opening balances and a chart of accounts go in; general, bank,
vendor and customer ledgers with running balances, trial balances with prefix,
class and section rollups, and journal vouchers come out, for every company and
year in one distributed job.
"""

from balancebook.scope import Scope, UNMAPPED_ACCOUNT
from balancebook.sources.tables import LedgerTables

__all__ = ["Scope", "UNMAPPED_ACCOUNT", "LedgerTables"]
