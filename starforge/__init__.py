"""starforge: star-schema warehouse loads as Spark DataFrame jobs.

Extract normalized source tables into staging tables, keep Type 1 dimensions current
with stable surrogate keys, derive a date dimension, and rebuild the sales fact, all as
declarative DataFrame plans that Catalyst optimizes and Spark runs at cluster scale.
"""

__version__ = "0.1.0"
