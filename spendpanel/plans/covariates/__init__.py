"""Lagged covariates from the wide tables of health costs and operating results."""
