"""Common table expressions (CTEs) shared by the DuckDB queries. All timestamps are naive UTC."""

TRACKED_LANGUAGES = "('Python', 'Java', 'C#')"


def utc(column: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def batch_end(column: str) -> str:
    """Return SQL for the end of the UTC minute that contains a timestamp."""
    return f"date_trunc('minute', {utc(column)}) + INTERVAL 1 MINUTE"


def cleaned(column: str) -> str:
    """Return SQL that cleans a description to match the line feed format."""
    return f"regexp_replace(coalesce({column}, ' '), '[^a-zA-Z ]', '', 'g')"


def words(text: str) -> str:
    """Return SQL that splits text on spaces into a list of non-empty tokens."""
    return f"list_filter(string_split({text}, ' '), lambda piece: piece <> '')"


DELIVERED = f"""
delivered AS (
    SELECT seq, {utc("observed_at")} AS observed_at, poll_id, query_language, full_name, language,
           stars, {utc("pushed_at")} AS pushed_at, description,
           {batch_end("observed_at")} AS batch_time
    FROM observations
)"""

SIGHTINGS = f"{DELIVERED}, sightings AS (SELECT DISTINCT * FROM delivered)"

RECORDS = f"""{SIGHTINGS},
first_sightings AS (
    SELECT * FROM sightings WHERE language IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY full_name, batch_time ORDER BY poll_id, pushed_at DESC NULLS LAST, seq) = 1
),
records AS (SELECT * REPLACE ({cleaned("description")} AS description) FROM first_sightings)"""

REPOS = f"""{SIGHTINGS},
repos AS (
    SELECT *, {words(f"lower({cleaned('description')})")} AS words
    FROM sightings WHERE language IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY observed_at DESC, seq DESC) = 1
)"""

PUSHED_COUNTS = """
pushed_counts AS (
    SELECT batch_time, language, count(DISTINCT full_name) AS pushed_count
    FROM sightings
    WHERE language IS NOT NULL
      AND date_trunc('minute', pushed_at) = date_trunc('minute', observed_at)
    GROUP BY ALL
)"""


def decoded(table_name: str = "wire_lines") -> str:
    """Return the ``decoded`` CTE, which parses each line of a table into fields."""
    return f"""
decoded AS (
    SELECT line_id, {utc("received_at")} AS received_at, {batch_end("received_at")} AS batch_time,
           fields[1] AS language, fields[3] AS description,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]{{1,18}}')
                THEN try_cast(fields[2] AS BIGINT) END AS stars
    FROM (SELECT *, string_split(value, ',') AS fields FROM {table_name})
)"""


LINE_RECORDS = f"""{decoded()},
records AS (SELECT * FROM decoded WHERE stars IS NOT NULL AND description IS NOT NULL)"""

# The CTEs below can be chained after either RECORDS or LINE_RECORDS.
BATCH_METRICS = """
figures AS (
    SELECT batch_time, language, count(*) AS repo_count, sum(stars) AS star_sum,
           sum(stars) / count(*) AS star_average
    FROM records GROUP BY ALL
)"""

HISTORY = f"""{BATCH_METRICS},
history AS (
    SELECT b.batch_time, language, sum(repo_count)::BIGINT AS repo_count,
           sum(star_sum) / sum(repo_count) AS star_average,
           sum(if(f.batch_time = b.batch_time, repo_count, 0))::BIGINT AS batch_count
    FROM (SELECT DISTINCT batch_time FROM figures) b JOIN figures f ON f.batch_time <= b.batch_time
    GROUP BY ALL
)"""

WORDS = f"""
occurrences AS (
    SELECT * EXCLUDE (description), unnest({words("description")}) AS word
    FROM records WHERE language IN {TRACKED_LANGUAGES}
),
ranked_words AS (
    SELECT language, word, count(*) AS word_count,
           row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, word) AS word_rank
    FROM occurrences GROUP BY language, word
),
word_lists AS (
    SELECT language,
           string_agg('(' || word || ',' || word_count || ')', ',' ORDER BY word_rank) AS top_words
    FROM ranked_words WHERE word_rank <= 10 GROUP BY language
)"""

LANGUAGES = """
languages (place, language, label) AS (
    VALUES (1, 'Python', 'Python'), (2, 'Java', 'Java'), (3, 'C#', 'CSharp')
)"""

PAGES = f"""
page_documents AS (
    SELECT DISTINCT poll_id, query_language, {utc("observed_at")} AS observed_at,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document
    FROM search_pages
),
responses AS (
    SELECT poll_id, query_language, observed_at, json_type(document) = 'OBJECT' AS is_readable,
           (document ->> 'incomplete_results') = 'true' AS is_incomplete,
           CASE WHEN json_type(document, '$.items') = 'ARRAY'
                THEN json_extract(document, '$.items[*]') END AS listed
    FROM page_documents
),
items AS (
    SELECT poll_id, query_language, position, observed_at, item ->> 'full_name' AS full_name,
           item ->> 'language' AS language, (item ->> 'stargazers_count')::BIGINT AS stars,
           {utc("(item ->> 'pushed_at')::TIMESTAMPTZ")} AS pushed_at,
           item ->> 'description' AS description
    FROM (
        SELECT * EXCLUDE (listed), unnest(listed) AS item,
               generate_subscripts(listed, 1) AS position
        FROM responses
    )
)"""

ITEM_ORDER = """
    poll_id, pushed_at DESC NULLS LAST,
    list_position(['Java', 'Python', 'CSharp'], query_language) NULLS LAST, query_language, position
"""

IS_COMPLETE = "language IS NOT NULL AND full_name IS NOT NULL AND stars IS NOT NULL"

PAGE_RECORDS = f"""{PAGES},
records AS (
    SELECT * REPLACE ({cleaned("description")} AS description) FROM items WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (
        PARTITION BY full_name, date_trunc('minute', observed_at) ORDER BY {ITEM_ORDER}) = 1
)"""

POSTS = f"""
results (place, result_name, label_key, value_key) AS (
    VALUES (1, 'totals', 'language', 'count'),
           (2, 'activity', 'language', 'count'),
           (3, 'stars', 'language', 'star_average'),
           (4, 'python_words', 'Pythonwords', 'count'),
           (5, 'csharp_words', 'CSharpwords', 'count'),
           (6, 'java_words', 'Javawords', 'count')
),
parsed_posts AS (
    SELECT post_id, {utc("posted_at")} AS posted_at, result_name, payload,
           from_json(document -> label_key, '["VARCHAR"]') AS labels,
           from_json(document -> value_key, '["DOUBLE"]') AS numbers,
           from_json(document -> 'count', '["BIGINT"]') AS counts,
           CASE WHEN result_name = 'activity'
                THEN from_json(document -> 'C_time', '["VARCHAR"]') END AS times
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS document
        FROM result_posts
    ) JOIN results USING (result_name)
),
posts AS (
    SELECT * FROM parsed_posts
    WHERE len(labels) > 0 AND len(labels) = len(numbers)
      AND list_count(labels) = len(labels) AND list_count(numbers) = len(numbers)
)"""
