"""Network traffic analytics on Spark: from packet captures to labelled, scored flows."""

__version__ = "0.1.0"
