"""DuckDB reference queries for the dashboard and report jobs."""

from forgepulse.plans.analysis_sql import RUNNING_COUNTS
from forgepulse.plans.inputs_sql import (
    BATCH_METRICS,
    LANGUAGES,
    LINE_RECORDS,
    POSTS,
    PUSHED_COUNTS,
    RECORDS,
    SIGHTINGS,
    WORDS,
    utc,
    words,
)

SERVE_DASHBOARD = f"""
WITH {POSTS}, {LANGUAGES},
newest AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY result_name ORDER BY posted_at DESC, post_id DESC) = 1
),
points AS (
    SELECT * FROM posts WHERE result_name = 'activity'
    QUALIFY row_number() OVER (
        PARTITION BY date_trunc('minute', posted_at) ORDER BY posted_at DESC, post_id DESC) = 1
    ORDER BY posted_at DESC LIMIT 6
),
panels (panel, language, position, label, value) AS (
    SELECT 'totals', label, 1, NULL::VARCHAR, coalesce(numbers[list_position(labels, language)], 0)
    FROM newest, languages WHERE result_name = 'totals'
    UNION ALL
    SELECT 'stars', label, 1, NULL, numbers[list_position(labels, language)]
    FROM newest JOIN languages ON list_contains(labels, language) WHERE result_name = 'stars'
    UNION ALL
    SELECT 'activity', label, dense_rank() OVER (ORDER BY posted_at), times[1],
           numbers[list_position(labels, language)]
    FROM points, languages
    UNION ALL
    SELECT 'words', label, generate_subscripts(labels[:10], 1), unnest(labels[:10]),
           unnest(numbers[:10])
    FROM newest JOIN languages ON result_name = lower(label) || '_words'
)
SELECT * FROM panels WHERE (SELECT count(*) FROM newest) = 6
"""

DASHBOARD_STATE_PER_LOAD = f"""
WITH {POSTS},
per_instant AS (
    SELECT result_name, posted_at, labels, counts FROM posts
    QUALIFY post_id = max(post_id) OVER (PARTITION BY result_name, posted_at)
),
wanted AS (
    SELECT load_id, {utc("loaded_at")} AS loaded_at, result_name, place
    FROM dashboard_loads, results
),
states AS (
    SELECT load_id, arg_min(w.result_name, place) FILTER (posted_at IS NULL) AS waiting_for,
           any_value(labels) FILTER (place = 1) AS labels,
           any_value(counts) FILTER (place = 1) AS counts,
           max(epoch_us(loaded_at) - epoch_us(posted_at)) / 1e6 AS age
    FROM wanted w
    ASOF LEFT JOIN per_instant p ON p.result_name = w.result_name AND loaded_at >= posted_at
    GROUP BY load_id
),
shown AS (
    SELECT load_id,
           coalesce(counts[list_position(labels, 'Python')], 0) AS python_total,
           coalesce(counts[list_position(labels, 'Java')], 0) AS java_total,
           coalesce(counts[list_position(labels, 'C#')], 0) AS csharp_total,
           age AS stale_seconds
    FROM states WHERE waiting_for IS NULL
)
SELECT load_id, waiting_for, shown.* EXCLUDE (load_id) FROM states LEFT JOIN shown USING (load_id)
"""

TOTALS_ACROSS_RESTARTS = f"""
WITH {POSTS},
flagged AS (
    SELECT *, coalesce(list_sum(counts) < lag(list_sum(counts)) OVER (ORDER BY posted_at, post_id),
                       true) AS starts_run
    FROM posts WHERE result_name = 'totals'
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (ORDER BY posted_at, post_id) AS run_no FROM flagged
),
closing AS (
    SELECT *, min(posted_at) OVER (PARTITION BY run_no) AS started_at FROM numbered
    QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY posted_at DESC, post_id DESC) = 1
)
SELECT run_no, language, started_at, posted_at AS ended_at,
       counts[list_position(labels, language)] AS run_count,
       sum(run_count) OVER (PARTITION BY language ORDER BY run_no)::BIGINT AS lifetime_count
FROM (SELECT *, unnest(list_distinct(labels)) AS language FROM closing)
"""

UNPACK_POSTED_RESULTS = f"""
WITH {POSTS}
SELECT post_id, generate_subscripts(labels, 1) AS position, result_name, posted_at,
       unnest(labels) AS label, unnest(numbers) AS value, unnest(times[:len(labels)]) AS time_label
FROM posts
"""

FROM_COLUMN_JSON = f"""
WITH {POSTS}
SELECT post_id, unnest(generate_series(1, greatest(len(labels), len(counts)))) AS position,
       unnest(labels) AS language, unnest(counts) AS count
FROM parsed_posts WHERE result_name = 'totals'
"""

TO_COLUMN_JSON = f"""
WITH {LINE_RECORDS}, {WORDS}
SELECT language, json_object('word', list(word ORDER BY word_rank),
                             'count', list(word_count ORDER BY word_rank))::VARCHAR AS payload
FROM ranked_words WHERE word_rank <= 10 GROUP BY language
"""

ZERO_FILL_TOTALS = f"""
SELECT language, label, coalesce(repo_count, 0) AS repo_count
FROM tracked_languages LEFT JOIN ({RUNNING_COUNTS}) USING (language)
"""

LABEL_LANGUAGES = f"""
WITH {LINE_RECORDS}
SELECT language, label, sum(stars) / count(*) AS star_average
FROM tracked_languages JOIN records USING (language) GROUP BY ALL
"""

PIVOT_SERIES = f"""
WITH {LINE_RECORDS}, {BATCH_METRICS}
SELECT batch_time, strftime(batch_time, '%H:%M:%S') AS time_label,
       150 - max(repo_count) FILTER (language = 'Python') AS python_headroom,
       150 - max(repo_count) FILTER (language = 'Java') AS java_headroom,
       150 - max(repo_count) FILTER (language = 'C#') AS csharp_headroom
FROM figures GROUP BY batch_time
"""

TRAILING_POINTS = f"""
WITH {SIGHTINGS}, {PUSHED_COUNTS},
newest AS (SELECT DISTINCT batch_time FROM sightings ORDER BY batch_time DESC LIMIT 6)
SELECT batch_time, language, label, dense_rank() OVER (ORDER BY batch_time) AS point_no,
       pushed_count
FROM (FROM newest, tracked_languages) LEFT JOIN pushed_counts USING (batch_time, language)
"""

WORD_COUNT_MAP = f"""
WITH {LINE_RECORDS},
lists AS (
    SELECT language, word, count(*) AS n,
           row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, word) AS place
    FROM (SELECT language, unnest({words("description")}) AS word FROM records)
    GROUP BY language, word QUALIFY place <= 10
)
SELECT language, label, list(word ORDER BY place) AS words,
       map(list(word ORDER BY place), list(n ORDER BY place)) AS word_counts
FROM tracked_languages JOIN lists USING (language) GROUP BY language, label
"""

CONSOLE_REPORT = (
    f"SELECT * FROM ({RUNNING_COUNTS}) ORDER BY repo_count, language LIMIT 20"
)


def _build_summary_sql(records_cte: str, time_column: str) -> str:
    return f"""
WITH {records_cte}, {WORDS}, {LANGUAGES},
totals AS (
    SELECT language, count(*) AS n,
           sign(sum(stars)) * ((20 * abs(sum(stars)) + n) // (2 * n))::DECIMAL(30, 0) * 0.1 AS mean
    FROM records GROUP BY language
),
seconds AS (SELECT epoch(date_trunc('second', {time_column}))::BIGINT AS moment FROM records),
report (line_no, line) AS (
    SELECT 1::BIGINT, min(moment) || ':' || max(moment) FROM seconds
    UNION ALL
    SELECT 1 + place, label || ':' || coalesce(n || ':' || mean, '0:0.0')
    FROM languages LEFT JOIN totals USING (language)
    UNION ALL
    SELECT 4 + place, label || ':' || coalesce(top_words, '')
    FROM languages LEFT JOIN word_lists USING (language)
)
SELECT * FROM report WHERE EXISTS (FROM records)
"""


SUMMARY_REPORT = _build_summary_sql(LINE_RECORDS, "received_at")

RUN_SUMMARY_REPORT = _build_summary_sql(RECORDS, "observed_at")
