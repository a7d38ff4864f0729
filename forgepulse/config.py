"""Default settings for the collector, the analyses and the dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass

# Languages that get a word list and appear on the dashboard, in display order.
TRACKED_LANGUAGES = ("Python", "Java", "C#")
# Display name overrides, by language.
DISPLAY_LABELS = {"C#": "CSharp"}
# Search terms in the order the collector requests them within a poll.
FEED_LANGUAGE_ORDER = ("Java", "Python", "CSharp")

BATCH_SECONDS = 60
POLLS_PER_EPOCH = 4
PAGE_SIZE = 50
# Three full pages. The activity chart plots this value minus the batch's record count.
MAX_ITEMS_PER_POLL = 150
DEFAULT_TOP_K = 10
CONSOLE_ROWS = 20
CHART_POINTS = 6


@dataclass(frozen=True)
class ResultFormat:
    """JSON keys used to post an analysis result to the dashboard."""

    name: str
    label_key: str
    value_key: str = "count"
    value_type: str = "bigint"
    time_key: str | None = None


# Per-language results posted by the analysis job, in the order the dashboard waits for them.
TOTALS = ResultFormat("totals", "language")
ACTIVITY = ResultFormat("activity", "language", time_key="C_time")
STARS = ResultFormat("stars", "language", "star_average", "double")
# The dashboard then waits for these languages' word lists, followed by any others.
REQUIRED_LANGUAGE_ORDER = ("Python", "C#", "Java")


def display_label(language: str) -> str:
    """Return the display name of a language."""
    return DISPLAY_LABELS.get(language, language)


def word_results(languages: Sequence[str]) -> dict[str, ResultFormat]:
    """Return each language's word list format, e.g. ``csharp_words`` with key ``CSharpwords``."""
    ordered = [
        language
        for language in (*REQUIRED_LANGUAGE_ORDER, *languages)
        if language in languages
    ]
    labels = {language: display_label(language) for language in ordered}
    if len({label.lower() for label in labels.values()}) < len(labels):
        raise ValueError(
            f"the word lists of {list(labels)} would not all have different names"
        )
    return {
        language: ResultFormat(f"{label.lower()}_words", f"{label}words")
        for language, label in labels.items()
    }


def build_result_formats(languages: Sequence[str]) -> tuple[ResultFormat, ...]:
    """Return the formats of all results posted for ``languages``."""
    return (TOTALS, ACTIVITY, STARS, *word_results(languages).values())


RESULTS = build_result_formats(TRACKED_LANGUAGES)
