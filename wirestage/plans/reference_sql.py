"""Shared pieces of the reference SQL (DuckDB dialect) that state what the
staging and landing jobs return.  Each job module builds its own named SQL
constants from these; tests run them over the same tables and compare."""

# Text is readable when it is a JSON object whose totalResults is an integer.
READABLE = (
    "(CASE WHEN json_valid({b}) THEN (CASE WHEN json_type({b}) = 'OBJECT' "
    "THEN coalesce(json_type({b}, '$.totalResults') IN ('UBIGINT', 'BIGINT'), false) ELSE false END) "
    "ELSE false END)"
)

# Publish text to a UTC instant: ISO date-time, optional 1-6 digit fraction,
# optional Z or +HH:MM/-HH:MM (none means UTC); anything else is NULL.
PUBLISHED = (
    "(CASE WHEN regexp_full_match({p}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN try_cast(CASE WHEN regexp_matches({p}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {p} ELSE {p} || 'Z' END AS TIMESTAMPTZ) END)"
)

# Pieces of text split at runs of ASCII white space; -1 for NULL.
WORDS = "(CASE WHEN {c} IS NULL THEN -1 ELSE len(regexp_split_to_array({c}, '[ \\t\\n\\x0B\\f\\r]+')) END)"

# Topic trimmed of ASCII white space and lower-cased.
TOPIC = "lower(regexp_replace({t}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"

# Default load time of the jobs.
LOAD_TS = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

STAGING_COLS = (
    "batch_id, topic, language, author, content, description, publishedat, title, url, "
    "source_name, source_id, load_timestamp"
)

# Latest landing per page, latest settings per request, planned page counts,
# counted pages and their articles as staging rows.
STAGE_CTES = f"""
landing AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, topic, language, page
    ORDER BY fetched_at DESC, body DESC NULLS LAST, status DESC NULLS LAST, error DESC NULLS LAST) AS rn
  FROM response_pages),
latest AS (
  SELECT batch_id, topic, language, page, fetched_at, status, body, error,
         {READABLE.format(b="body")} AS readable
  FROM landing WHERE rn = 1),
settings AS (
  SELECT batch_id, topic, language, requested_at, min_rows, max_pages FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, topic, language
      ORDER BY requested_at DESC, min_rows DESC NULLS LAST, max_pages DESC NULLS LAST) AS rn
    FROM news_requests) WHERE rn = 1),
totals AS (
  SELECT s.batch_id, s.topic, s.language, s.min_rows, s.max_pages,
         CASE WHEN l.readable THEN CAST(json_extract(l.body, '$.totalResults') AS BIGINT) END AS total_results
  FROM settings s LEFT JOIN latest l
    ON l.batch_id = s.batch_id AND l.topic = s.topic AND l.language = s.language AND l.page = 1),
plan AS (
  SELECT *, CAST(CASE WHEN total_results IS NOT NULL THEN
                    greatest(CASE WHEN max_pages IS NULL THEN ceil(total_results / 100.0)
                             ELSE least(ceil(total_results / 100.0), max_pages) END, 0) END AS INTEGER) AS n_pages
  FROM totals),
counted AS (
  SELECT l.* FROM latest l JOIN plan p USING (batch_id, topic, language)
  WHERE l.page BETWEEN 1 AND p.n_pages),
counted_articles AS (
  SELECT batch_id, topic, language, page, unnest(arts) AS a
  FROM (SELECT *, json_extract(body, '$.articles[*]') AS arts FROM counted WHERE readable)),
staged AS (
  SELECT batch_id, topic, language,
         json_extract_string(a, '$.author') AS author,
         json_extract_string(a, '$.content') AS content,
         json_extract_string(a, '$.description') AS description,
         {PUBLISHED.format(p="json_extract_string(a, '$.publishedAt')")} AS publishedat,
         json_extract_string(a, '$.title') AS title,
         json_extract_string(a, '$.url') AS url,
         json_extract_string(a, '$.source.name') AS source_name,
         json_extract_string(a, '$.source.id') AS source_id,
         {LOAD_TS} AS load_timestamp
  FROM counted_articles)
"""

# Every article of every readable landing (no planning), with its position.
ALL_ARTICLES_CTES = f"""
readable_pages AS (
  SELECT *, json_extract(body, '$.articles[*]') AS arts FROM response_pages
  WHERE {READABLE.format(b="body")}),
all_articles AS (
  SELECT batch_id, topic, language, page, fetched_at,
         CAST(generate_subscripts(arts, 1) - 1 AS INTEGER) AS position, unnest(arts) AS a
  FROM readable_pages)
"""

# Verdict per request from staged rows named ``staged``.
VERDICT_CTES = """
staged_counts AS (SELECT batch_id, topic, language, count(*) AS n FROM staged GROUP BY ALL),
verdicts AS (
  SELECT s.batch_id, s.topic, s.language, coalesce(c.n, 0) AS n_rows, s.min_rows,
         coalesce(s.min_rows IS NOT NULL AND coalesce(c.n, 0) > s.min_rows, false) AS passed
  FROM settings s LEFT JOIN staged_counts c USING (batch_id, topic, language))
"""

# The cleaning job over rows named ``to_clean``: dedup, NULL filter, restamp,
# word count.
CLEANED_CTE = f"""
cleaned AS (
  SELECT batch_id, topic, language, author, content, description, publishedat, title, url,
         source_name, source_id, {LOAD_TS} AS load_timestamp, CAST({WORDS.format(c="content")} AS INTEGER) AS n_words
  FROM (SELECT DISTINCT {STAGING_COLS} FROM to_clean)
  WHERE author IS NOT NULL AND description IS NOT NULL)
"""
