"""loadlens: training-load analytics on Spark.

The package turns GPS training exports and staff workbooks into weekly
acute:chronic workload ratios, squad risk lists and latest-session
comparisons, computed for every athlete and metric at once as Spark
DataFrame transformations.
"""

__all__ = ["config"]
