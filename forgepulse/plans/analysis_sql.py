"""DuckDB reference queries for the core analysis jobs."""

from forgepulse.plans.inputs_sql import (
    BATCH_METRICS,
    HISTORY,
    LINE_RECORDS,
    PUSHED_COUNTS,
    RECORDS,
    SIGHTINGS,
    TRACKED_LANGUAGES,
    WORDS,
    decoded,
)
from forgepulse.plans.vocabulary_sql import TOP_WORDS_HISTORY_CTES

LINE_METRICS_CTES = f"{LINE_RECORDS}, {BATCH_METRICS}"

DECODE_LINES = f"""
WITH {decoded()}
SELECT line_id, language, stars, description,
       stars IS NOT NULL AND description IS NOT NULL AS is_valid
FROM decoded
"""

BATCH_COUNTS = (
    f"WITH {LINE_METRICS_CTES} SELECT batch_time, language, repo_count FROM figures"
)

BATCH_HEADROOM = f"""
WITH {LINE_METRICS_CTES}
SELECT batch_time, language, repo_count, 150 - repo_count AS headroom,
       strftime(batch_time, '%H:%M:%S') AS time_label,
       row_number() OVER (PARTITION BY batch_time ORDER BY headroom, language) AS position
FROM figures
"""

BATCH_AVG_STARS = (
    f"WITH {LINE_METRICS_CTES} SELECT batch_time, language, star_average FROM figures"
)

RUNNING_COUNTS = f"""
WITH {LINE_RECORDS} SELECT language, count(*) AS repo_count FROM records GROUP BY language
"""

ORDER_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY repo_count, language) AS position FROM ({RUNNING_COUNTS})
"""

RECENTLY_PUSHED_COUNTS = (
    f"WITH {SIGHTINGS}, {PUSHED_COUNTS} SELECT * FROM pushed_counts"
)

RUNNING_AVG_STARS = f"""
WITH {RECORDS}, {HISTORY} SELECT batch_time, language, repo_count, star_average FROM history
"""

DISTINCT_REPO_TOTALS = f"""
WITH {SIGHTINGS},
seen AS (
    SELECT batch_time, language, full_name,
           batch_time = min(batch_time) OVER (PARTITION BY language, full_name) AS is_new
    FROM sightings WHERE language IS NOT NULL
)
SELECT batch_time, language, count(DISTINCT full_name) AS seen_repos,
       count(DISTINCT full_name) FILTER (is_new) AS new_repos,
       sum(new_repos) OVER (PARTITION BY language ORDER BY batch_time)::BIGINT AS repo_count
FROM seen GROUP BY batch_time, language
"""

ACTIVITY_SPIKES = f"""
WITH {LINE_METRICS_CTES}
SELECT batch_time, language, repo_count, median(repo_count) OVER recent AS baseline
FROM figures WHERE language IN {TRACKED_LANGUAGES}
WINDOW recent AS (
    PARTITION BY language ORDER BY batch_time ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND repo_count > 2 * baseline
"""

SQL_OVER_RESULTS = f"""
WITH {RECORDS}, {WORDS}
SELECT language, count(*) AS repo_count, sum(stars) / count(*) AS star_average,
       (SELECT count(*) FROM ranked_words w WHERE w.language = r.language) AS vocabulary,
       row_number() OVER (ORDER BY count(*), language) AS position
FROM records r GROUP BY language
"""

PUBLISH_BATCH_PAYLOADS = f"""
WITH {LINE_RECORDS}, {HISTORY}, {TOP_WORDS_HISTORY_CTES},
word_results (language, result_name, label_key) AS (
    VALUES ('Python', 'python_words', 'Pythonwords'),
           ('C#', 'csharp_words', 'CSharpwords'),
           ('Java', 'java_words', 'Javawords')
)
SELECT batch_time, 'totals' AS result_name,
       json_object('language', list(language ORDER BY repo_count, language),
                   'count', list(repo_count ORDER BY repo_count))::VARCHAR AS payload
FROM history GROUP BY batch_time
UNION ALL
SELECT batch_time, 'activity',
       json_object('language', list(language ORDER BY 150 - repo_count, language),
                   'count', list(150 - repo_count ORDER BY 150 - repo_count),
                   'C_time', list(strftime(batch_time, '%H:%M:%S')))::VARCHAR
FROM figures GROUP BY batch_time
UNION ALL
SELECT batch_time, result_name,
       json_object(label_key, list(word ORDER BY word_rank),
                   'count', list(word_count ORDER BY word_rank))::VARCHAR
FROM list_history JOIN word_results USING (language) GROUP BY batch_time, result_name, label_key
"""

PUBLISH_SNAPSHOT = f"""
WITH {LINE_METRICS_CTES} SELECT language, batch_time, repo_count, star_average FROM figures
"""

LATEST_SNAPSHOT = f"""
SELECT *, count(*) OVER (PARTITION BY language) AS versions
FROM ({PUBLISH_SNAPSHOT}) QUALIFY batch_time = max(batch_time) OVER (PARTITION BY language)
"""
