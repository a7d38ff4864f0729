"""DuckDB reference queries for the individual pipeline steps."""

from forgepulse.plans.inputs_sql import (
    DELIVERED,
    LINE_RECORDS,
    RECORDS,
    SIGHTINGS,
    TRACKED_LANGUAGES,
    decoded,
)

ORDER_BY_PUSHED = f"""
WITH {SIGHTINGS}
SELECT poll_id,
       row_number() OVER (
           PARTITION BY poll_id ORDER BY pushed_at DESC NULLS LAST, seq) AS poll_rank,
       seq, full_name, pushed_at
FROM sightings
"""

DROP_NULL_LANGUAGE = f"""
WITH {DELIVERED} SELECT * EXCLUDE (batch_time) FROM delivered WHERE language IS NOT NULL
"""

DEDUP_IN_EPOCH = f"WITH {RECORDS} SELECT * FROM first_sightings"

DEFAULT_DESCRIPTION = (
    "SELECT seq, coalesce(description, ' ') AS description FROM observations"
)

CLEAN_DESCRIPTION = """
SELECT seq, description, regexp_replace(description, '[^a-zA-Z ]', '', 'g') AS cleaned
FROM observations
"""

PROJECT_RECORDS = (
    f"WITH {RECORDS} SELECT observed_at, language, stars, description FROM records"
)

ENCODE_LINES = f"""
WITH {RECORDS}
SELECT observed_at, language || ',' || stars || ',' || description AS value FROM records
"""

ASSIGN_BATCHES = (
    f"WITH {decoded()} SELECT line_id, received_at, batch_time FROM decoded"
)

BATCH_TIME_LABEL = f"""
WITH {decoded()}
SELECT DISTINCT batch_time, strftime(batch_time, '%H:%M:%S') AS time_label FROM decoded
"""

FILTER_LANGUAGES = f"""
WITH {LINE_RECORDS} SELECT line_id, language, description FROM records WHERE language IN {TRACKED_LANGUAGES}
"""

DROP_BLANK_DESCRIPTIONS = f"SELECT * FROM ({FILTER_LANGUAGES}) WHERE description <> ' '"

TOKENIZE = f"""
SELECT line_id, language, unnest(string_split(description, ' ')) AS word
FROM ({DROP_BLANK_DESCRIPTIONS})
"""

DROP_EMPTY_TOKENS = f"SELECT * FROM ({TOKENIZE}) WHERE word <> ''"
