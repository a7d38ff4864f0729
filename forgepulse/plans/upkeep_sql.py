"""DuckDB reference queries that compute the maintained tables' final state in a single pass."""

from forgepulse.plans.inputs_sql import LINE_RECORDS, SIGHTINGS, words

UPSERT_REPO_CATALOG = f"""
WITH {SIGHTINGS}
SELECT full_name, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(*) AS sightings,
       last(s.language ORDER BY observed_at, seq) FILTER (s.language IS NOT NULL) AS language,
       last(stars ORDER BY observed_at, seq) AS stars,
       last(description ORDER BY observed_at, seq) AS description, max(pushed_at) AS last_pushed_at
FROM sightings s GROUP BY full_name
"""

MERGE_LATE_LINES = f"""
WITH {LINE_RECORDS}
SELECT batch_time, language, count(*) AS repo_count, sum(stars) / count(*) AS star_average,
       count(*) FILTER (is_late) AS late_lines,
       CASE late_lines WHEN 0 THEN 'kept' WHEN repo_count THEN 'inserted' ELSE 'updated' END
           AS change
FROM (SELECT *, batch_time < max(batch_time) OVER (ORDER BY line_id) AS is_late FROM records)
GROUP BY batch_time, language
"""

EXPIRE_OLD_LINES = f"""
WITH {LINE_RECORDS},
ranked AS (
    SELECT language, word, count(*) AS uses,
           row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, word) AS place
    FROM (SELECT language, unnest({words("description")}) AS word FROM records)
    GROUP BY language, word
),
lists AS (
    SELECT language, string_agg('(' || word || ',' || uses || ')', ',' ORDER BY place) AS listed
    FROM ranked WHERE place <= 10 GROUP BY language
)
SELECT language, count(*) FILTER (is_old) AS expired_lines,
       count(*) FILTER (NOT is_old) AS kept_lines, sum(stars) / count(*) AS star_average,
       coalesce(any_value(listed), '') AS top_words
FROM (SELECT *, received_at::DATE < max(received_at::DATE) OVER () AS is_old FROM records)
LEFT JOIN lists USING (language) GROUP BY language
"""
