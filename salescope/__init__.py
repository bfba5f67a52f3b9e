"""salescope: sales analytics and recommendation jobs on Apache Spark.

From one table of exported sales lines the package computes ABC revenue
classes, recency-frequency-monetary (RFM) segments for clients and products,
churn scores and risk tiers, learned client segments, similar-product lists,
ranked recommendations in both directions, and the metrics that evaluate
served recommendation lists.  Every job is a function over Spark DataFrames.
"""

__version__ = "0.5.0"


def _ship_with_tasks() -> None:
    """Send this package's code to Python workers inside each task.

    Functions run by ``mapInPandas`` and ``applyInPandas`` are pickled by
    value, so executors do not need the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
