"""Storage-agnostic DataFrame transformations.

Parameter names indicate which form of the event log an operator expects: ``raw`` as exported, ``silver``
from :func:`cleaning.build_silver_events`, or ``cleaned`` from :func:`cleaning.clean_events`.
"""
