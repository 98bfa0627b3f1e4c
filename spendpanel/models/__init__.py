"""Model estimators. Spark does all work that scales with the data and reduces it to a few sums.

Only these sufficient statistics, whose size depends solely on the model's terms, are collected to
the driver to solve for the estimates.
"""
