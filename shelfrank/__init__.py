"""shelfrank: ranking the products shown in e-commerce search sessions, on Spark.

The library rolls behavioural logs up into per-product, per-user and per-pair
signals, joins them to the search sessions with product, price and user
tables, derives and imputes features, splits sessions by time, trains
LambdaRank boosted-tree ensembles as distributed Spark jobs, evaluates them
per session and blends their scores into one ordered product list per session.

Every operator is a ``DataFrame -> DataFrame`` function; nothing collects
candidate rows to the driver.
"""

__version__ = "0.1.0"
