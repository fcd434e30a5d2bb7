"""Analyses implemented as DataFrame transformations.

A `ledger` is a DataFrame with the columns of `fundtrail.schema.LEDGER_SCHEMA` that the operator needs. Unless
documented otherwise, rows are not deduplicated, strings are compared exactly, and monetary amounts stay decimal.
"""
