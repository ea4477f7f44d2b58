"""songline: Spark jobs that turn stored song-catalogue answers and lyric pages into clean lyric tables.

The library is organised as

* ``songline.functions`` -- column expressions (text normalisation, word arrays, HTML text extraction);
* ``songline.sources``   -- raw-zone JSON Lines, fetch logs and warehouse tables;
* ``songline.operators`` -- DataFrame -> DataFrame operators (cleaning, ingest, reports, text statistics);
* ``songline.streaming`` -- Structured Streaming versions of the continuous jobs;
* ``songline.plans``     -- multi-stage jobs and the ``(spark, data_dir)`` entry points.
"""

__version__ = "0.1.0"
