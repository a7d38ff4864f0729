"""DuckDB reference queries for the word analyses."""

from forgepulse.plans.inputs_sql import (
    LINE_RECORDS,
    RECORDS,
    REPOS,
    TRACKED_LANGUAGES,
    WORDS,
    words,
)

TOP_WORDS_HISTORY_CTES = f"""{WORDS},
batch_words AS (SELECT batch_time, language, word, count(*) AS n FROM occurrences GROUP BY ALL),
batches AS (
    SELECT batch_time, row_number() OVER (ORDER BY batch_time) AS batch_no
    FROM records GROUP BY batch_time
),
list_history AS MATERIALIZED (
    SELECT b.batch_time, batch_no, language, word, sum(n)::BIGINT AS word_count,
           row_number() OVER (
               PARTITION BY batch_no, language ORDER BY sum(n) DESC, word) AS word_rank
    FROM batches b JOIN batch_words w ON w.batch_time <= b.batch_time
    GROUP BY b.batch_time, batch_no, language, word QUALIFY word_rank <= 10
)"""

TOP_WORDS = f"""
WITH {RECORDS}, {WORDS}
SELECT language, word_rank, word, word_count FROM ranked_words WHERE word_rank <= 10
"""

ORDER_WORDS = f"WITH {RECORDS}, {WORDS} SELECT * FROM ranked_words"

BATCH_WORD_COUNTS = f"""
WITH {LINE_RECORDS}, {WORDS}
SELECT batch_time, language, word, count(*) AS word_count FROM occurrences GROUP BY ALL
"""

RUNNING_WORD_COUNTS = f"""
WITH {LINE_RECORDS}, {WORDS} SELECT language, word, word_count FROM ranked_words
"""

TOP_WORDS_HISTORY = f"""
WITH {LINE_RECORDS}, {TOP_WORDS_HISTORY_CTES}
SELECT l.batch_time, l.language, l.word_rank, l.word, l.word_count, p.word_rank AS previous_rank
FROM list_history l
LEFT JOIN list_history p
    ON p.batch_no = l.batch_no - 1 AND p.language = l.language AND p.word = l.word
"""

TOP_PHRASES = f"""
WITH {LINE_RECORDS},
texts AS (
    SELECT language, {words("description")} AS words, unnest([2, 3])::BIGINT AS phrase_words
    FROM records WHERE language IN {TRACKED_LANGUAGES}
),
phrases AS (
    SELECT language, phrase_words,
           unnest(list_transform(range(1, len(words) - phrase_words + 2),
               lambda i: array_to_string(words[i:i + phrase_words - 1], ' '))) AS phrase
    FROM texts
)
SELECT language, phrase_words,
       row_number() OVER (
           PARTITION BY language, phrase_words ORDER BY count(*) DESC, phrase) AS phrase_rank,
       phrase, count(*) AS phrase_count
FROM phrases GROUP BY language, phrase_words, phrase QUALIFY phrase_rank <= 10
"""

TRENDING_WORDS = f"""
WITH {LINE_RECORDS}, {WORDS},
hourly AS (
    SELECT date_trunc('hour', received_at) AS hour_start, language, word, count(*) AS n
    FROM occurrences GROUP BY ALL
),
earlier AS (SELECT * REPLACE (hour_start + INTERVAL 1 HOUR AS hour_start) FROM hourly),
compared AS (
    SELECT hour_start, language, word, h.n AS word_count, coalesce(e.n, 0) AS previous_count,
           (word_count + 1) / (previous_count + 1) AS growth
    FROM (FROM hourly SEMI JOIN earlier USING (hour_start, language)) h
    LEFT JOIN earlier e USING (hour_start, language, word)
)
SELECT hour_start, language,
       row_number() OVER (
           PARTITION BY hour_start, language ORDER BY growth DESC, word) AS trend_rank,
       word, word_count, previous_count, growth
FROM compared WHERE word_count >= 5 AND growth > 1 QUALIFY trend_rank <= 10
"""

DISTINCTIVE_WORDS = f"""
WITH {REPOS},
tracked AS (SELECT * FROM repos WHERE language IN {TRACKED_LANGUAGES}),
sizes AS (
    SELECT language, count(*) AS n, sum(count(*)) OVER () - count(*) AS m
    FROM tracked GROUP BY language
),
counts AS (
    SELECT language, word, count(*) AS repo_count,
           (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS other_count
    FROM (SELECT language, unnest(list_distinct(words)) AS word FROM tracked)
    GROUP BY language, word
)
SELECT language,
       row_number() OVER (
           PARTITION BY language ORDER BY (repo_count + 1) / (other_count + 1) DESC, word
       ) AS word_rank,
       word, repo_count, other_count,
       ((repo_count + 1) / (n + 2)) / ((other_count + 1) / (m + 2)) AS lift
FROM counts JOIN sizes USING (language) WHERE repo_count >= 5 QUALIFY word_rank <= 10
"""

KEYWORD_RANK = f"""
WITH RECURSIVE {REPOS},
touching AS (
    SELECT language, unnest(words) AS a, unnest(words[2:]) AS b
    FROM repos WHERE language IN {TRACKED_LANGUAGES}
),
links AS MATERIALIZED (
    SELECT language, a, b, count(*) / sum(count(*)) OVER (PARTITION BY language, a) AS share
    FROM (SELECT language, a, b FROM touching UNION ALL SELECT language, b, a FROM touching)
    WHERE a <> b GROUP BY language, a, b
),
scores AS (
    SELECT 0 AS step, language, a AS word, count(*) AS neighbour_count,
           count(*) OVER (PARTITION BY language) AS n, 1 / n AS score
    FROM links GROUP BY language, a
    UNION ALL
    SELECT step + 1, l.language, b, count(*), n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores s JOIN links l ON l.language = s.language AND a = word
    GROUP BY step, l.language, b, n HAVING step < 20
)
SELECT language, word, neighbour_count, score FROM scores WHERE step = 20
"""

WORD_GROUPS = f"""
WITH RECURSIVE {REPOS},
uses AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY word) AS repo_count
    FROM (SELECT full_name, unnest(list_distinct(words)) AS word FROM repos)
),
links AS MATERIALIZED (
    SELECT a.word, a.repo_count, b.word AS partner
    FROM uses a JOIN uses b ON a.full_name = b.full_name AND a.word <> b.word
    GROUP BY a.word, a.repo_count, b.word, b.repo_count
    HAVING count(*) >= 3 AND 4 * count(*) >= a.repo_count + b.repo_count - count(*)
),
reachable AS (
    SELECT word, repo_count, word AS other FROM links
    UNION
    SELECT r.word, r.repo_count, partner FROM reachable r JOIN links l ON l.word = r.other
)
SELECT word, min(other) AS group_word, count(*) AS group_size, repo_count
FROM reachable GROUP BY word, repo_count
"""
