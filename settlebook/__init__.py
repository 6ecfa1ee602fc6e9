"""Revenue reporting, reconciliation and data-quality jobs for a payment ledger, on PySpark."""

__version__ = "0.2.0"
