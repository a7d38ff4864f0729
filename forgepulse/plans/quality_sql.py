"""DuckDB reference queries for the data quality reports."""

from forgepulse.plans.inputs_sql import (
    PAGES,
    PUSHED_COUNTS,
    RECORDS,
    SIGHTINGS,
    TRACKED_LANGUAGES,
)

FEED_HEALTH = f"""
WITH {PAGES}
SELECT date_trunc('hour', observed_at) AS hour_start, query_language, count(*) AS page_count,
       count(listed) AS good_pages,
       count(*) FILTER (is_readable AND listed IS NULL) AS refused_pages,
       count(*) FILTER (NOT is_readable) AS unreadable_pages,
       count(*) FILTER (len(listed) = 0) AS empty_pages,
       count(listed) FILTER (is_incomplete) AS incomplete_pages,
       coalesce(sum(len(listed)), 0)::BIGINT AS item_count
FROM responses GROUP BY ALL
"""

FEED_OUTAGES = f"""
WITH {PAGES},
streaks AS (
    SELECT *, count(listed) OVER feed AS streak, lead(observed_at) OVER feed AS next_at
    FROM responses WINDOW feed AS (PARTITION BY query_language ORDER BY poll_id)
)
SELECT query_language, min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id,
       count(*) AS failed_pages, first(observed_at ORDER BY poll_id) AS started_at,
       last(next_at ORDER BY poll_id) AS recovered_at
FROM streaks WHERE listed IS NULL GROUP BY query_language, streak
"""

FEED_TURNOVER = f"""
WITH {PAGES},
named AS (
    SELECT poll_id, query_language,
           list_distinct(list_transform(listed, lambda item: item ->> 'full_name')) AS names
    FROM responses WHERE listed IS NOT NULL
),
paired AS (
    SELECT *, lag(poll_id) OVER feed AS previous_poll_id, lag(names) OVER feed AS earlier
    FROM named WINDOW feed AS (PARTITION BY query_language ORDER BY poll_id)
)
SELECT poll_id, query_language, previous_poll_id,
       len(list_intersect(names, earlier)) AS kept_repos,
       len(names) - kept_repos AS new_repos, len(earlier) - kept_repos AS gone_repos,
       kept_repos = 0 AND len(names) > 0 AND len(earlier) > 0 AS may_have_missed
FROM paired WHERE previous_poll_id IS NOT NULL
"""

FEED_LANGUAGE_MATRIX = f"""
WITH {SIGHTINGS}
SELECT query_language, language, count(*) AS sightings, count(DISTINCT full_name) AS repo_count,
       count(*) / sum(count(*)) OVER (PARTITION BY query_language) AS feed_share,
       count(label) > 0 AS is_expected
FROM sightings LEFT JOIN tracked_languages USING (query_language, language)
WHERE language IS NOT NULL GROUP BY query_language, language
"""

INGEST_FUNNEL = f"""
WITH {RECORDS}
SELECT date_trunc('hour', observed_at) AS hour_start, query_language, count(*) AS raw_rows,
       count(*) - count(DISTINCT seq) AS repeated_rows,
       count(DISTINCT seq) FILTER (language IS NULL) AS no_language,
       count(DISTINCT seq) FILTER (language IS NOT NULL AND NOT is_record) AS seen_again,
       count(DISTINCT seq) FILTER (is_record) AS record_count
FROM (SELECT *, seq IN (SELECT seq FROM records) AS is_record FROM delivered) GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = f"""
WITH {SIGHTINGS},
delays AS (
    SELECT observed_at,
           (epoch_us(max(observed_at) OVER (ORDER BY seq)) - epoch_us(observed_at)) / 1e6 AS delay
    FROM sightings
)
SELECT date_trunc('hour', observed_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay > 60) AS over_minute,
       count(*) FILTER (delay > 3600) AS over_hour, max(delay) AS max_late_seconds
FROM delays GROUP BY ALL
"""

CLEANING_LOSS = f"""
WITH {RECORDS},
texts AS (
    SELECT language, description AS raw, regexp_replace(description, '[^a-zA-Z ]', '', 'g') AS kept
    FROM first_sightings
)
SELECT language, count(*) AS record_count, count(*) FILTER (raw IS NULL) AS missing,
       count(*) FILTER (raw = kept) AS untouched,
       count(*) FILTER (raw <> kept AND trim(kept) = '') AS emptied,
       count(*) FILTER (raw <> kept AND trim(kept) <> '') AS altered,
       coalesce(sum(length(raw)), 0)::BIGINT AS chars_before,
       coalesce(sum(length(raw) - length(kept)), 0)::BIGINT AS chars_deleted
FROM texts GROUP BY language
"""

HEADROOM_VS_PUSHED = f"""
WITH {RECORDS}, {PUSHED_COUNTS},
minutes AS (
    SELECT language, 150 - count(*) AS headroom, coalesce(max(pushed_count), 0) AS pushed
    FROM records LEFT JOIN pushed_counts USING (batch_time, language)
    WHERE language IN {TRACKED_LANGUAGES} GROUP BY batch_time, language
)
SELECT language, count(*) AS batch_count, avg(headroom) AS mean_headroom,
       avg(pushed) AS mean_pushed, avg(abs(headroom - pushed)) AS mean_abs_gap,
       CASE WHEN count(DISTINCT headroom) > 1 AND count(DISTINCT pushed) > 1
            THEN corr(headroom, pushed) END AS correlation
FROM minutes GROUP BY language
"""

REPEAT_BIAS_REPORT = f"""
WITH {RECORDS},
marked AS (
    SELECT *, count(*) OVER repo AS n, batch_time = max(batch_time) OVER repo AS is_latest
    FROM records WINDOW repo AS (PARTITION BY language, full_name)
)
SELECT language, count(*) AS record_count, count(DISTINCT full_name) AS repo_count,
       avg(stars) AS record_mean, avg(stars) FILTER (is_latest) AS repo_mean,
       first(full_name ORDER BY n DESC, full_name) AS top_repo, max(n) AS top_repo_records
FROM marked GROUP BY language
"""
