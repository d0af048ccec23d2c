"""Spark jobs that build and analyse a corpus of company earnings-call transcripts.

The package is organised by role:

* ``sources``   -- reading and writing the tables the jobs exchange,
* ``functions`` -- column expressions and small per-row helpers (HTML, JSON checks),
* ``operators`` -- DataFrame -> DataFrame transformations, one per job step,
* ``plans``     -- runnable jobs taking ``(spark, data_dir)`` that wire operators to tables,
* ``streaming`` -- Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"
