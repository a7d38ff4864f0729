"""Parse raw search responses: one JSON page per poll and feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.documents import parse_json_object, with_column_evaluated_once

# Schema of a repository item; all other JSON fields are ignored.
ITEM_FIELDS = """
    full_name string, language string, stargazers_count bigint, pushed_at string, description string
"""
PAGE_COLUMNS = ("poll_id", "query_language", "observed_at")


def parse_pages(pages: DataFrame, item_fields: str = ITEM_FIELDS) -> DataFrame:
    """Parse each response body into ``is_readable, is_incomplete, items``.

    A page is successful if it has an ``items`` array, even an empty one. A readable page without
    it is an error response from the server. Duplicate pages are not removed.
    """
    page = parse_json_object(
        "body", f"incomplete_results boolean, items array<struct<{item_fields}>>"
    )
    return with_column_evaluated_once(pages, "page", page).select(
        *PAGE_COLUMNS,
        F.col("page").isNotNull().alias("is_readable"),
        F.col("page.incomplete_results").alias("is_incomplete"),
        F.col("page.items").alias("items"),
    )


def parse_distinct_pages(
    pages: DataFrame, *columns: Column | str, item_fields: str = ITEM_FIELDS
) -> DataFrame:
    """Parse and deduplicate pages, selecting ``PAGE_COLUMNS`` and the given columns.

    Bodies are parsed before deduplication, so only the selected columns are shuffled.
    """
    parsed = parse_pages(pages, item_fields).select(*PAGE_COLUMNS, *columns)
    return parsed.dropDuplicates(["poll_id", "query_language"])


def explode_items(parsed_pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``items`` into one typed row per element, with a 1-based ``position``.

    With ``keep_empty``, a page without items yields one row with null item fields.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    passthrough_cols = [name for name in parsed_pages.columns if name != "items"]
    return parsed_pages.select(
        *passthrough_cols, explode("items").alias("index", "item")
    ).select(
        *passthrough_cols,
        (F.col("index") + 1).cast("bigint").alias("position"),
        "item.full_name",
        "item.language",
        F.col("item.stargazers_count").alias("stars"),
        F.col("item.pushed_at").try_cast("timestamp").alias("pushed_at"),
        "item.description",
    )


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and return one row per repository listed on a successful page."""
    return explode_items(parse_distinct_pages(pages, "items"))


def is_complete_item() -> Column:
    """Check that an item's required fields are all non-null."""
    has_name, has_language, has_stars = (
        F.col(c).isNotNull() for c in ("full_name", "language", "stars")
    )
    return has_name & has_language & has_stars
