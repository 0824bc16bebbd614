"""Audits and analyses of the event log, implemented as DataFrame transformations.

Unless documented otherwise, string comparisons are exact, dates are UTC, and events are not deduplicated.
"""
