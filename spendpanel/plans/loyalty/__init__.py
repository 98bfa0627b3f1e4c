"""Supplier loyalty: the share of a municipality's spending retained by the same suppliers."""
