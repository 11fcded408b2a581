"""loomkit: Spark-native jobs for basket reorder prediction, grid reserve
forecasting, price-bar trading signals and household energy bidding.

Every operator is a ``DataFrame -> DataFrame`` function that works on any
number of series at once (a series is identified by key columns and ordered by
an explicit order column).  Pipelines in :mod:`loomkit.plans` bind operators to
the raw tables of a data folder.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
