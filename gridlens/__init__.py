"""gridlens: electricity-market analytics on Apache Spark.

The package turns landed market feeds (day-ahead prices, generation readings,
raw JSON/XML payloads, Turkish real-time feeds) into keyed hourly tables and
computes profiles, spreads, risk figures, back-tests, forecasts and bid
recommendations for many nodes and zones at once.

Layout:

* ``functions``  - column expressions shared by all jobs (rounding, calendar, codes)
* ``sources``    - table readers, payload parsers, feed normalisers and sinks
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - end-to-end jobs taking ``(spark, base_dir)``
* ``streaming``  - Structured Streaming versions of the refresh jobs
"""

__version__ = "0.1.0"
