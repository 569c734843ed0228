"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` — a folder
holding the landed ``response_pages``, the ``news_requests``, the
``staged_articles`` and the ``article_warehouse`` tables as Parquet — reads
what it needs, writes its own tables under the session's shared folder and
returns its result as a DataFrame."""

# Load time the jobs stamp when the caller gives none.  A fixed instant keeps
# reruns of a job reproducible; pass the run's own time in production.
DEFAULT_LOAD_TS = "2024-07-01T00:00:00Z"
