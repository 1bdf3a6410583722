"""heartscope: explainable risk-classification analytics on Spark.

The package turns delivered screening extracts into a cleaned cohort, checks
their quality, profiles the cohort, cross-validates classifiers, evaluates and
explains held-out predictions, and builds the reporting datasets, all as lazy
DataFrame operators that scale with the cluster.
"""

__version__ = "0.1.0"
