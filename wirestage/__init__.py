"""wirestage: a Spark-native loader for paginated news-search feeds.

Landed API response pages are parsed, flattened into staging rows, gated on
volume, cleaned and appended to an article warehouse.  Every step is a
DataFrame transformation, so the same code runs as a batch job, inside a
Structured Streaming ``foreachBatch`` and over any table size.

Layout:

* ``functions``  - column expressions (publish-time parsing, word counts, ...)
* ``sources``    - reading tables, decoding response bodies, fetching pages
* ``operators``  - DataFrame -> DataFrame steps (dedup, gate, id assignment, ...)
* ``sinks``      - table writers (append, overwrite, truncate, clustered, ...)
* ``plans``      - end-to-end jobs over a folder of tables
* ``streaming``  - incremental forms of the staging and loading jobs
"""

__version__ = "0.1.0"
