"""revlens: product and revenue analytics as Spark DataFrame jobs.

Every analytic is a plain function from DataFrames to a DataFrame. They
group by ``by`` columns (``dataset_id`` by default), so one job computes
the metrics of many tenant datasets at once, and they stay lazy until a
sink or the caller runs an action.
"""

__version__ = "0.1.0"
