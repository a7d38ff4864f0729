"""DuckDB reference queries for the exact trend analyses."""

from forgepulse.plans.inputs_sql import REPOS, SIGHTINGS

LANGUAGE_SHARE_ROLLUP = f"""
WITH {SIGHTINGS},
periods AS (
    SELECT grain, date_trunc(grain, observed_at)::TIMESTAMP AS period_start, language, full_name
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM sightings)
    WHERE language IS NOT NULL
),
active AS (SELECT grain, period_start, count(DISTINCT full_name) AS n FROM periods GROUP BY ALL)
SELECT grain, period_start, language, count(DISTINCT full_name) AS repo_count,
       repo_count / n AS repo_share,
       row_number() OVER (
           PARTITION BY grain, period_start ORDER BY repo_count DESC, language) AS language_rank
FROM periods JOIN active USING (grain, period_start) GROUP BY grain, period_start, language, n
"""

LANGUAGE_MIGRATIONS = f"""
WITH {SIGHTINGS},
ends AS (
    SELECT first(language ORDER BY observed_at, seq) AS from_language,
           last(language ORDER BY observed_at, seq) AS to_language,
           last(stars ORDER BY observed_at, seq) AS stars
    FROM sightings WHERE language IS NOT NULL GROUP BY full_name
)
SELECT from_language, to_language, count(*) AS repo_count, sum(stars)::BIGINT AS star_sum
FROM ends WHERE from_language <> to_language GROUP BY ALL
"""

TRENDING_REPOS = f"""
WITH {SIGHTINGS},
gains AS (
    SELECT observed_at::DATE AS trend_date, full_name,
           last(s.language ORDER BY observed_at, seq) AS language,
           last(stars ORDER BY observed_at, seq) AS closing,
           closing - first(stars ORDER BY observed_at, seq) AS star_gain
    FROM sightings s WHERE s.language IS NOT NULL GROUP BY trend_date, full_name
)
SELECT trend_date, language,
       row_number() OVER (
           PARTITION BY trend_date, language ORDER BY star_gain DESC, full_name) AS trend_rank,
       full_name, star_gain, closing AS stars
FROM gains WHERE star_gain > 0 QUALIFY trend_rank <= 10
"""

STAR_DISTRIBUTION = f"""
WITH {REPOS},
placed AS (
    SELECT language, stars, count(*) OVER (PARTITION BY language) AS n,
           row_number() OVER (PARTITION BY language ORDER BY stars) AS place
    FROM repos
)
SELECT language, count(*) AS repo_count, avg(stars) AS star_average,
       min(stars) FILTER (100 * place >= 50 * n) AS p50,
       min(stars) FILTER (100 * place >= 90 * n) AS p90,
       min(stars) FILTER (100 * place >= 99 * n) AS p99, max(stars) AS max_stars,
       sum(stars) FILTER (place > n - (n + 99) // 100) / nullif(sum(stars), 0) AS top_share
FROM placed GROUP BY language
"""

OWNER_LEADERBOARD = f"""
WITH {SIGHTINGS},
owned AS (
    SELECT *, split_part(full_name, '/', 1) AS owner,
           row_number() OVER (PARTITION BY full_name ORDER BY observed_at DESC, seq DESC) AS age
    FROM sightings
),
owners AS (
    SELECT owner,
           count(DISTINCT (full_name, pushed_at)) FILTER (pushed_at IS NOT NULL) AS push_count,
           count(DISTINCT full_name) AS repo_count, count(DISTINCT language) AS language_count,
           sum(stars) FILTER (age = 1)::BIGINT AS star_sum
    FROM owned GROUP BY owner
)
SELECT row_number() OVER (ORDER BY push_count DESC, owner) AS owner_rank, *
FROM owners QUALIFY owner_rank <= 100
"""

REPO_RETENTION_COHORTS = f"""
WITH {SIGHTINGS},
members AS (
    SELECT full_name, observed_at::DATE AS seen_on,
           first(observed_at::DATE) OVER repo AS cohort_date,
           first(s.language) OVER repo AS language
    FROM sightings s WHERE s.language IS NOT NULL
    WINDOW repo AS (PARTITION BY full_name ORDER BY observed_at, seq)
),
cohorts AS (
    SELECT cohort_date, language, count(DISTINCT full_name) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_date, language, seen_on - cohort_date AS day_offset,
       count(DISTINCT full_name) AS active_repos, cohort_size,
       active_repos / cohort_size AS retention
FROM members JOIN cohorts USING (cohort_date, language)
GROUP BY cohort_date, language, day_offset, cohort_size
"""

PUSH_FREQUENCY_DISTRIBUTION = f"""
WITH {REPOS},
pushes AS (SELECT DISTINCT full_name, pushed_at FROM sightings WHERE pushed_at <= observed_at),
gaps AS (
    SELECT full_name,
           epoch(pushed_at - lag(pushed_at) OVER (PARTITION BY full_name ORDER BY pushed_at)) AS gap
    FROM pushes QUALIFY gap IS NOT NULL
)
SELECT language,
       list_max(list_filter([0, 60, 600, 3600, 86400, 604800], lambda b: b <= gap))::BIGINT
           AS bucket_seconds,
       count(*) AS gap_count, count(DISTINCT full_name) AS repo_count
FROM gaps JOIN repos USING (full_name) GROUP BY ALL
"""

REPO_CHANGE_HISTORY = f"""
WITH {SIGHTINGS},
changes AS (
    SELECT *, row_number() OVER repo AS place, count(*) OVER (PARTITION BY full_name) AS n
    FROM sightings WHERE language IS NOT NULL
    WINDOW repo AS (PARTITION BY full_name ORDER BY observed_at, seq)
    QUALIFY language IS DISTINCT FROM lag(language) OVER repo
         OR description IS DISTINCT FROM lag(description) OVER repo
)
SELECT full_name, row_number() OVER repo AS version_no, language, description,
       observed_at AS valid_from, lead(observed_at) OVER repo AS valid_to,
       coalesce(lead(place) OVER repo, n + 1) - place AS sightings
FROM changes WINDOW repo AS (PARTITION BY full_name ORDER BY place)
"""
