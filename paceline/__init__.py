"""paceline: athletics results and training-diary analytics on Apache Spark.

Every report is a DataFrame transformation over all athletes at once; choosing
one athlete is only a filter on the output.  Sub-packages:

* ``sources``   -- typed table reads, the versioned table store, JSON ingest,
                   meet-sheet loading, deletions and JSON export.
* ``functions`` -- Column expressions shared by the reports (day parsing,
                   best-mark direction, training loads, text formatting).
* ``operators`` -- the reports themselves, pure DataFrame -> DataFrame.
* ``plans``     -- multi-output jobs that write to a folder (peaking report,
                   daily-load upsert).
* ``streaming`` -- Structured Streaming versions of the ingest and load jobs.
"""

__version__ = "0.1.0"
