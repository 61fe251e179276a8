"""quarry: population reports, word frequencies and movie recommendations on Spark.

Every public function takes and returns Spark DataFrames (or paths it reads and
writes through Spark's data source API), so the work is planned by Catalyst and
runs on the cluster. What reaches the driver is small and counted first: model
metrics, row counts that choose a plan, and item factors proven small enough to
broadcast.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
