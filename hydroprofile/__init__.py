"""Spark analytics for ocean-float temperature readings.

``plans`` contains end-to-end jobs composed from ``operators`` (DataFrame transformations),
``models`` (fitting and scoring), ``functions`` (column expressions), ``sources`` (readers and
writers) and ``streaming`` (streaming jobs), all of which can be used independently.
"""

__version__ = "0.1.0"
