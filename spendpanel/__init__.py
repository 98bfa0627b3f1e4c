"""Market shares, supplier loyalty and panel models for municipal spending, on Spark."""

__version__ = "0.1.0"
