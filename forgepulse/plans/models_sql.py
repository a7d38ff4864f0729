"""DuckDB reference queries for the rows that the models score, excluding the prediction column."""

from forgepulse.plans.analysis_sql import BATCH_COUNTS
from forgepulse.plans.inputs_sql import SIGHTINGS, TRACKED_LANGUAGES
from forgepulse.plans.upkeep_sql import UPSERT_REPO_CATALOG

REPO_ACTIVITY = f"""
WITH {SIGHTINGS}
SELECT full_name, greatest(max(stars), 0) AS max_stars,
       count(DISTINCT batch_time) AS active_minutes, count(DISTINCT pushed_at) AS push_count
FROM sightings GROUP BY full_name
"""

LANGUAGE_SPLITS = f"""
SELECT full_name, language,
       CASE WHEN language IS NULL THEN 'unlabelled'
            WHEN length(full_name) % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM ({UPSERT_REPO_CATALOG})
WHERE regexp_matches(description, '[a-zA-Z]') AND (language IS NULL OR language IN {TRACKED_LANGUAGES})
"""

NEWEST_BATCHES = f"""
WITH counts AS (
    SELECT *, lag(repo_count) OVER (PARTITION BY language ORDER BY batch_time) AS previous_count,
           dense_rank() OVER (ORDER BY batch_time DESC) AS age
    FROM ({BATCH_COUNTS})
)
SELECT * EXCLUDE (age) FROM counts
WHERE age <= (SELECT ceil(max(age) / 5) FROM counts)
  AND language IN {TRACKED_LANGUAGES} AND previous_count IS NOT NULL
"""

REPO_RETURNS = f"""
WITH {SIGHTINGS}
SELECT full_name, count(DISTINCT seen_on) FILTER (seen_on < newest) AS active_days,
       bool_or(seen_on = newest) AS came_back
FROM (SELECT *, observed_at::DATE AS seen_on, max(seen_on) OVER () AS newest FROM sightings)
GROUP BY full_name HAVING active_days > 0
"""
