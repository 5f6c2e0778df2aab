"""salescope: Spark jobs for an online shop's sale-day activity log.

The package answers four families of questions about a shop's activity log around
its 11 November sale, all as Spark DataFrame plans that scale with the log:

* rankings: the most engaged items, sellers, categories and brands of a day;
* demographics: how that day's buyers split by gender and age;
* repeat buyers: per (user, merchant) history features, Spark ML classifiers
  trained on them, and the ordered submission file built from their scores;
* data care: typed ingestion of raw deliveries, quarantine of bad lines,
  quality reports, approximate sketches and streaming versions of the counts.

Layout:

``functions``  column expressions (codes, strict parsing, text formats)
``sources``    schemas, readers, writers and resumable stages
``operators``  DataFrame -> DataFrame building blocks
``plans``      end-to-end jobs taking ``(spark, data_dir)``
``streaming``  Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
