"""tallyspark: Spark-native payment analytics and return-task processing.

Two parts share one package:

* transaction analytics over a payments export (ranking, category summaries,
  distribution statistics, monthly cohorts, top users by net amount), and
* return-task processing over uploaded task sheets (intake, routing, triage,
  outcome rules over captured attempts, write-back, run reports).

Everything is expressed as DataFrame transformations; ``plans`` binds them to
tables on disk and ``streaming`` keeps the same results current incrementally.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
