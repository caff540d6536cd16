"""tablefit: classical model fitting, scoring and evaluation as Spark DataFrame jobs.

Every operator is a DataFrame transformation planned by Catalyst.  Work that
grows with the number of rows runs on executors; the driver only ever holds
model-sized state (a few weights, a palette, a d x d matrix).
"""

__version__ = "0.1.0"
