"""The loyalty study: its model frame, panel regressions and robustness checks."""
