"""A delivery costs what it brings, however long the history before it."""

import pytest

from forgepulse import filesystem
from forgepulse.functions.clock import DAY
from forgepulse.plans import streams
from forgepulse.sinks import keyed_table
from tests.building import item, lines, make_observation, page, settings, write_table
from tests.measuring import count_shuffled_rows

SHORT_HISTORY = 1500


def make_unique_word(minute: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in str(abs(minute)))


def wire_lines(minutes: range) -> list[tuple]:
    return lines(
        *((60 * m, f"Java,1,web {make_unique_word(m)}") for m in minutes if m % 3 != 1)
    )


def search_pages(minutes: range) -> list[tuple]:
    return [
        page(4 * m, [item(f"a/{m}", pushed=60 * m, description=make_unique_word(m))])
        for m in minutes
    ]


def observations(minutes: range) -> list[tuple]:
    """A new repository every minute, a bot whose session never ends, and one day-late row."""
    rows = [
        make_observation(
            3 * minutes[-1] + 2, 60 * minutes[-1] - DAY, "a/bot", feed="Python"
        )
    ]
    rows += [make_observation(3 * m, 60 * m, "a/bot", pushed=60 * m) for m in minutes]
    return rows + [make_observation(3 * m + 1, 60 * m, f"a/{m}") for m in minutes]


@pytest.mark.parametrize(
    ("job_type", "table"),
    [
        (streams.LineAnalysis, wire_lines),
        (streams.SilenceAlerts, wire_lines),
        (streams.TotalsHistory, wire_lines),
        (streams.LiveDashboard, search_pages),
        (streams.ActivitySessions, observations),
        (streams.CrossFeedOverlap, observations),
        (streams.CurrentRepoStats, observations),
    ],
)
def test_ten_times_the_history_shuffles_about_as_many_rows(
    spark, tmp_path, job_type, table
):
    def cost_after(history: int) -> int:
        folder = tmp_path / str(history)

        def deliver(minutes: range) -> None:
            data_dir = write_table(folder, table.__name__, table(minutes))
            stream = streams.stream_table(spark, data_dir, table.__name__)
            job_type(spark, str(folder / "output")).start(stream).awaitTermination()

        deliver(range(-history, 0))
        return count_shuffled_rows(spark, folder, lambda: deliver(range(3)))

    as_if_large = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, as_if_large):
        short = cost_after(SHORT_HISTORY)
        long = cost_after(10 * SHORT_HISTORY)
    assert 0 < long <= 1.5 * short < SHORT_HISTORY


def test_finding_the_live_commits_does_not_list_the_old_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_PAGE", 2)
    table = keyed_table.KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    listed = []
    for version in range(8):
        table.rewrite(spark.range(version, version + 1), version)
    child_names = filesystem.child_names

    def recorded(*arguments):
        listed.extend(child_names(*arguments))
        return child_names(*arguments)

    monkeypatch.setattr(filesystem, "child_names", recorded)
    assert [row.id for row in table.read().collect()] == [7]
    assert sum(name.startswith("commit=") for name in listed) == 2
    assert [row.id for row in table.read(before=4).collect()] == [3]
