"""tessera: Spark-native jobs for trade forecasts, housing price models and movie recommendations.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), table readers and writers (``sources``), whole jobs that chain
them (``plans``) and Structured Streaming variants of the incremental jobs
(``streaming``).  Every job takes the folder holding its input tables as an
argument; outputs go to a run folder under the session's checkpoint directory.
"""

__all__ = ["runtime"]
