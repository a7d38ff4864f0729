"""URL parsing helpers. The scheme is optional, and missing components become empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?(?:/([^/?#]++)/)?"
)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host, without user info or port."""
    return F.coalesce(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), F.lit(""))


def extract_section(url: Column | str) -> Column:
    """Extract the first directory of the URL path."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))
