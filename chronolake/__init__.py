"""chronolake: versioned purchase history and GMV analytics over change logs, on Spark.

The package folds append-only change logs (purchases, the items they buy and a
late-arriving subsidiary tag) into a type 2 history, answers current-state and
point-in-time questions over it, gates every load with declarative quality
rules, ingests landed CSV files and streams, and generates repeatable test data.
"""

__version__ = "0.1.0"
