"""tidewater: keyed, ordered and windowed analytics for sensor readings and text on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators that run the same way on
tables and, where the semantics allow, on Structured Streaming sources:

* ``functions``  column expressions (tokenisers, line parsing, text rendering, UTF-8 decoding)
* ``sources``    readers for text files, recorded tables, topics, generated sequences and replays
* ``operators``  transforms, running (per-record) aggregates, count/time/session windows,
                 event-time late-row handling, word counts and approximate aggregates
* ``streaming``  keyed state, streaming ingest, streaming windows and word counts
* ``sinks``      dated rolling text archives and record delivery to an external endpoint
* ``plans``      ready-made jobs of the form ``job(spark, folder) -> DataFrame``
"""

__version__ = "0.1.0"
