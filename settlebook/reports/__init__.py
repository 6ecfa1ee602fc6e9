"""Finance reports built on the marts: revenue, cash, settlement, tenants and payers.

When `out_dir` is given, reports read the marts stored there instead of recomputing them.
"""
