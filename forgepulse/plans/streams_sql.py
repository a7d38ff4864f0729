"""DuckDB reference queries for the streaming jobs' output after consuming all input."""

from forgepulse.plans.analysis_sql import RUNNING_COUNTS
from forgepulse.plans.collector_sql import COLLECT_PAGES_TO_LINES
from forgepulse.plans.inputs_sql import (
    BATCH_METRICS,
    HISTORY,
    IS_COMPLETE,
    LANGUAGES,
    LINE_RECORDS,
    PAGE_RECORDS,
    PAGES,
    POSTS,
    RECORDS,
    REPOS,
    SIGHTINGS,
    TRACKED_LANGUAGES,
    WORDS,
)

ANALYSE_LINE_STREAM = f"""
WITH {LINE_RECORDS}, {BATCH_METRICS}, {WORDS}, {LANGUAGES},
newest AS (SELECT * FROM figures QUALIFY batch_time = max(batch_time) OVER ())
SELECT 'totals' AS result_name, language AS label, count(*)::DOUBLE AS value,
       row_number() OVER (ORDER BY count(*), language) AS position
FROM records GROUP BY language
UNION ALL
SELECT 'activity', language, 150 - repo_count,
       row_number() OVER (ORDER BY 150 - repo_count, language)
FROM newest
UNION ALL
SELECT 'stars', language, star_average, NULL FROM newest
UNION ALL
SELECT lower(label) || '_words', word, word_count, word_rank
FROM ranked_words JOIN languages USING (language)
"""

STREAM_PAGES_TO_DASHBOARD = f"""
WITH {PAGE_RECORDS}, {WORDS}, {LANGUAGES},
totals AS (SELECT language, count(*) AS n, avg(stars) AS star_average FROM records GROUP BY ALL),
pushes AS (
    SELECT language, count(DISTINCT full_name) AS pushed FROM items
    WHERE {IS_COMPLETE} AND date_trunc('minute', pushed_at) = date_trunc('minute', observed_at)
      AND observed_at >= (SELECT date_trunc('minute', max(observed_at)) FROM responses)
    GROUP BY language
)
SELECT language, coalesce(n, 0) AS repo_count, star_average, coalesce(pushed, 0) AS pushed_count,
       coalesce(top_words, '') AS top_words
FROM languages
LEFT JOIN totals USING (language)
LEFT JOIN pushes USING (language)
LEFT JOIN word_lists USING (language)
"""

STREAM_COLLECT_RECORDS = f"""
WITH {RECORDS}
SELECT batch_time, full_name, seq, observed_at, language, stars, description FROM records
"""

STORE_POSTED_RESULTS = f"""
WITH {POSTS}
SELECT result_name, post_id, posted_at, payload, len(labels) AS entry_count FROM posts
QUALIFY row_number() OVER (PARTITION BY result_name ORDER BY posted_at DESC, post_id DESC) = 1
"""

STREAM_RUNNING_TOTALS = RUNNING_COUNTS

STREAM_TOTALS_HISTORY = f"""
WITH {LINE_RECORDS}, {HISTORY} SELECT batch_time, language, batch_count, repo_count FROM history
"""

STREAM_RUNNING_WORD_COUNTS = f"""
WITH {LINE_RECORDS}, {WORDS}
SELECT language, word, count(*) AS word_count, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM occurrences GROUP BY ALL
"""

STREAM_SLIDING_TOP_WORDS = f"""
WITH {LINE_RECORDS}, {WORDS},
windowed AS (
    SELECT language, word,
           time_bucket(INTERVAL 5 MINUTE, received_at) + to_minutes(unnest([5, 10])) AS window_end
    FROM occurrences
)
SELECT window_end, language,
       row_number() OVER (
           PARTITION BY window_end, language ORDER BY count(*) DESC, word) AS word_rank,
       word, count(*) AS word_count
FROM windowed GROUP BY window_end, language, word QUALIFY word_rank <= 10
"""

STREAM_SILENCE_ALERTS = f"""
WITH {LINE_RECORDS},
steps AS (
    SELECT language, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY language ORDER BY received_at) AS resumed_at,
           max(received_at) OVER () AS feed_end
    FROM records
)
SELECT language, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, feed_end)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM steps WHERE language IN {TRACKED_LANGUAGES} AND silent_seconds > 60
"""

STREAM_RECENTLY_PUSHED = f"""
WITH {SIGHTINGS}
SELECT window_end, language, count(DISTINCT full_name) AS pushed_count
FROM (SELECT *, batch_time + to_minutes(unnest(range(5))) AS window_end FROM sightings)
WHERE language IS NOT NULL
  AND pushed_at >= window_end - INTERVAL 5 MINUTE AND pushed_at < window_end
GROUP BY ALL
"""

STREAM_CURRENT_REPO_STATS = f"""
WITH {REPOS}
SELECT language, count(*) AS repo_count, sum(stars)::BIGINT AS star_sum, avg(stars) AS star_average
FROM repos GROUP BY language
"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH {SIGHTINGS},
gaps AS (
    SELECT *, epoch_us(observed_at) - epoch_us(lag(observed_at) OVER repo) AS gap
    FROM sightings WINDOW repo AS (PARTITION BY full_name ORDER BY observed_at, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER repo AS session_no
    FROM gaps WINDOW repo AS (PARTITION BY full_name ORDER BY observed_at, seq)
)
SELECT full_name, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(*) AS sightings, count(DISTINCT pushed_at) AS push_count, max(stars) AS max_stars
FROM numbered GROUP BY full_name, session_no
"""

STREAM_STAR_MILESTONES = f"""
WITH {SIGHTINGS},
started AS (
    SELECT *, first(stars) OVER (PARTITION BY full_name ORDER BY observed_at, seq) AS first_stars
    FROM sightings
)
SELECT full_name, milestone, observed_at AS reached_at, stars
FROM (SELECT *, unnest([10, 100, 1000, 10000, 100000])::BIGINT AS milestone FROM started)
WHERE first_stars < milestone AND stars >= milestone
QUALIFY row_number() OVER (PARTITION BY full_name, milestone ORDER BY observed_at, seq) = 1
"""

STREAM_CROSS_FEED_OVERLAP = f"""
WITH {SIGHTINGS}
SELECT a.full_name, a.query_language, b.query_language AS other_feed,
       count(DISTINCT a.seq) AS matched_rows, min(a.observed_at) AS first_matched,
       max(a.observed_at) AS last_matched
FROM sightings a JOIN sightings b
    ON a.full_name = b.full_name AND a.query_language <> b.query_language
   AND abs(epoch_us(a.observed_at) - epoch_us(b.observed_at)) <= 60000000
GROUP BY ALL
"""

# No rows are late when the whole table is read as a single micro-batch.
STREAM_SESSIONS_WITH_LATENESS = STREAM_ACTIVITY_SESSIONS

STREAM_PAGES_TO_LINES = f"""
SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY line_no) AS position, value
FROM ({COLLECT_PAGES_TO_LINES})
"""

STREAM_PUSH_CHART = f"""
WITH {PAGES},
minutes AS (
    SELECT DISTINCT date_trunc('minute', observed_at) AS start FROM responses
    ORDER BY start DESC LIMIT 6
),
pushes AS (
    SELECT date_trunc('minute', observed_at) AS start, language,
           count(DISTINCT full_name) AS pushed_count
    FROM items WHERE {IS_COMPLETE} AND date_trunc('minute', pushed_at) = start GROUP BY ALL
)
SELECT start + INTERVAL 1 MINUTE AS batch_time, language, label,
       dense_rank() OVER (ORDER BY start) AS point_no, pushed_count
FROM (SELECT * FROM minutes, tracked_languages) LEFT JOIN pushes USING (start, language)
"""

REPLAY_DASHBOARD_FROM_LINES = f"""
WITH {LINE_RECORDS}, {BATCH_METRICS}, {WORDS}, {LANGUAGES},
shown AS (SELECT DISTINCT batch_time FROM figures ORDER BY batch_time DESC LIMIT 6),
panels (panel, language, position, entry, value) AS (
    SELECT 'words', language, word_rank, word, word_count::DOUBLE
    FROM ranked_words WHERE word_rank <= 10
    UNION ALL
    SELECT 'totals', language, 1, NULL, count(*) FROM records GROUP BY language
    UNION ALL
    SELECT 'stars', language, 1, NULL, star_average
    FROM figures WHERE batch_time = (SELECT max(batch_time) FROM shown)
    UNION ALL
    SELECT 'activity', language, dense_rank() OVER (ORDER BY batch_time),
           strftime(batch_time, '%H:%M:%S'), 150 - repo_count
    FROM (SELECT * FROM shown, languages) LEFT JOIN figures USING (batch_time, language)
)
SELECT panel, l.label AS language, position, entry AS label, value
FROM panels JOIN languages l USING (language) WHERE (SELECT count(*) FROM word_lists) = 3
"""
