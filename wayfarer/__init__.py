"""wayfarer: transport-mode recommendation analytics on Spark.

The package turns route-planning logs (route requests, the ordered plan lists
shown for them, the clicked plan and user profiles) into per-session feature
tables, and trains, cross-validates, bags and evaluates classifiers that
recommend a transport mode.  Every job is a DataFrame or MLlib plan, so
Catalyst prunes columns, pushes filters into the Parquet scans and chooses the
join strategy, and the same code runs on a laptop or on a large cluster.

Layout:

* ``sources``   - typed readers of the log tables and side documents, sinks.
* ``functions`` - column expressions (coordinates, time, plan-list arrays).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, aggregates,
  pivots, ranking, graph, spatial).
* ``ml``        - fitted features (TF-IDF, SVD, PCA, k-means), classifiers and
  metrics.
* ``plans``     - composed jobs: feature sets and the recommendation runs.
* ``streaming`` - incremental scoring of newly arriving sessions.
"""

__all__ = ["functions", "operators", "sources", "ml", "plans", "streaming"]
