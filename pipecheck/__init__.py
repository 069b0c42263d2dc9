"""pipecheck: validate, repair and triage data-pipeline outputs on Apache Spark.

The package is a set of plain functions that take and return DataFrames:

* ``sources``   -- readers for the platform's raw tables, check specs, runbooks and
  lineage manifests, each with a declared schema.
* ``functions`` -- small column expressions shared by many jobs (UTC days, text
  normalisation, fix-text rules).
* ``operators`` -- statistics, checks and verdicts, idempotent writers, lineage
  reachability, triage rules, sales reports, sketches and models.
* ``streaming`` -- Structured Streaming versions of the ingest and live jobs.
* ``plans``     -- one job per named report, each taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_by_value() -> None:
    """Send this package's Python code to executors with each task.

    The few jobs that run Python on executors (YAML decoding, model scoring) then work
    on any cluster without installing the package on every node.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
