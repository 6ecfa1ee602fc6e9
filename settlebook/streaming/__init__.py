"""Structured Streaming jobs that incrementally update tables as files arrive.

Fees and disputes arrive weeks after their charge and still affect that month's totals, so no job
sets a watermark: late data is never dropped, and results do not depend on arrival order.
A job stops after processing all available data or, given a trigger `interval` such as '5 minutes',
runs until it is stopped.
"""
