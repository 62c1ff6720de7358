"""tallyfold: a household-ledger warehouse on Apache Spark.

Loads a budgeting ledger with its change feed, exchange-rate and price-index
feeds and a health diary, and builds the staged views, intermediate models
and marts over them as DataFrame jobs.
"""

__version__ = "0.1.0"
