"""Reconciliations and audits that find and explain discrepancies between sources and marts."""
