"""DuckDB reference queries for the collector jobs."""

from forgepulse.plans.inputs_sql import (
    IS_COMPLETE,
    ITEM_ORDER,
    PAGE_RECORDS,
    PAGES,
    RECORDS,
    SIGHTINGS,
    cleaned,
)

SOURCES = f"""{PAGES},
sources AS (
    SELECT poll_id, query_language, observed_at,
           max(poll_id) FILTER (listed IS NOT NULL)
               OVER (PARTITION BY query_language ORDER BY poll_id) AS source_poll_id
    FROM responses
)"""

PARSE_SEARCH_PAGES = f"WITH {PAGES} SELECT * FROM items"

CARRY_FORWARD_PAGES = f"""
WITH {SOURCES}
SELECT s.poll_id, s.query_language, source_poll_id,
       coalesce(source_poll_id < s.poll_id, false) AS is_carried,
       coalesce(len(r.listed), 0) AS item_count,
       (epoch_us(s.observed_at) - epoch_us(r.observed_at)) / 1e6 AS stale_seconds
FROM sources s
LEFT JOIN responses r ON r.poll_id = source_poll_id AND r.query_language = s.query_language
"""

LATEST_PER_FEED = f"""
WITH {SIGHTINGS}
SELECT poll_id, query_language,
       row_number() OVER (
           PARTITION BY poll_id, query_language ORDER BY pushed_at DESC NULLS LAST, seq
       ) AS feed_rank,
       seq, full_name, pushed_at
FROM sightings QUALIFY feed_rank <= 50
"""

COLLECT_PAGES_TO_LINES = f"""
WITH {SOURCES},
epochs AS (SELECT *, (dense_rank() OVER (ORDER BY poll_id) - 1) // 4 AS epoch_no FROM sources),
filled AS (
    SELECT e.poll_id, epoch_no, i.* EXCLUDE (poll_id)
    FROM epochs e JOIN items i ON i.poll_id = source_poll_id AND i.query_language = e.query_language
),
sent AS (
    SELECT * FROM filled WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY epoch_no, full_name ORDER BY {ITEM_ORDER}) = 1
)
SELECT row_number() OVER (ORDER BY {ITEM_ORDER}) AS line_no, poll_id,
       language || ',' || stars || ',' || {cleaned("description")} AS value
FROM sent
"""

WRITE_LINES = f"""
WITH {RECORDS} SELECT language || ',' || stars || ',' || description AS value FROM records
"""

BACKFILL_RECORDS = f"""
WITH {PAGE_RECORDS}
SELECT observed_at::DATE AS record_date, language, count(*) AS record_count,
       count(DISTINCT full_name) AS repo_count, sum(stars)::BIGINT AS star_sum,
       sum(length(description))::BIGINT AS description_chars
FROM records GROUP BY ALL
"""
