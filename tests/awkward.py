"""Generate small edge-case tables with many ties, boundary values, duplicates and malformed text.

All data is synthetic, including the corrupted lines and responses.
"""

import json
from random import Random

from forgepulse.config import RESULTS
from tests.building import at, item

TRACKED_LANGUAGES = [
    ("Java", "Java", "Java"),
    ("Python", "Python", "Python"),
    ("C#", "CSharp", "CSharp"),
    ("Go", "Golang", "Go!"),
    ("Rust", "Rust", "Rust"),
]
FEEDS = ["Java", "Python", "CSharp", "Golang", "Ada"]
LANGUAGES = ["Java", "Python", "C#"] * 4 + [
    "Go",
    "java",
    "C# ",
    "",
    'Qu"ote\\',
    "￮",
    "😀",
]
WORDS = [
    "a",
    "A",
    "the",
    "tool",
    "web",
    "real-time",
    "café",
    "v2",
    "数据",
    "x\ty",
    "Zed",
    "",
    "😀",
]
PHRASES = [
    "red green blue",
    "green blue cyan",
    "north south",
    "line\nbreak",
    "",
    " ",
    "123",
]
STARS = [0, 0, 0, 1, 9, 10, 11, 99, 100, 1000, 123456, -3]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>502</html>",
    '{"items":null}',
    '{"items":{"full_name":"not/listed"}}',
    '{"message":"slow down","errors":[{"items":[]}]}',
    '{"items":[{"full_name":"cut/off","language":"Java","stargazers_count":1}',
    '{"items":[]} and more',
    "{'items':[]}",
    '[{"items":[]}]',
]
EDGE_CASE_LINES = [
    "",
    " ",
    ",,",
    ",1,",
    "Java",
    "Java,3",
    "Java,3\n",
    "Java,3\n,x",
    "Java, 3,x",
    "Java,٣,x",
    "Java,12.5,x",
    "Java,+3,plus",
    "Java,007,left,right",
    "Python,-1,two\r\nlines\r",
    "C#,1234567890123456789,too long",
    "Go,999999999999999999,huge",
    "Go,-999999999999999998,huge",
]


def _generate_timestamps(rng: Random, count: int) -> list[float]:
    """Return ascending times from late on a Sunday, with ties, minute boundaries and long gaps."""
    steps = [0, 0.000001, 14.999999, 15, 15, 15, 15, 30, 60, 60, 300]
    timestamps, now = [], -600.0
    for i in range(count):
        timestamps.append(now)
        now += rng.choice(steps)
        if i % (count // 5) == count // 5 - 1:
            now = now // 60 * 60 + rng.choice([3000, 86400])
    return timestamps


def _generate_description(rng: Random) -> str | None:
    words = " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))
    return rng.choice([None, words, words, rng.choice(PHRASES)])


def _generate_repo_name(rng: Random) -> str:
    regular_name = f"{rng.choice(['ann', 'Ann', 'bo', ''])}/repo{rng.randrange(25)}"
    return rng.choice(
        ["bot/hot", "bot/hot", regular_name, regular_name, regular_name, "no-owner"]
    )


def _push(rng: Random, now: float) -> float | None:
    offset = rng.choice(
        [None, 0, 0, 1, 59, 60, -1, -60, -240, -600, -90_000, -9_000_000]
    )
    return None if offset is None else now // 60 * 60 + offset


def _assign_out_of_order_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend ascending, non-contiguous 64-bit IDs, with some rows far out of event-time order."""
    delays = [rng.choice([0] * 8 + [7, 150]) for _ in rows]
    arrival_order = sorted(range(len(rows)), key=lambda index: index + delays[index])
    return [
        (2**62 + 3 * position, *rows[index])
        for position, index in enumerate(arrival_order)
    ]


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[3]] * 20


def _generate_observations(rng: Random) -> list[tuple]:
    rows = []
    for poll_id, now in enumerate(_generate_timestamps(rng, 60)):
        is_large_poll = poll_id == 7
        for _ in range(70 if is_large_poll else rng.randrange(14)):
            name = _generate_repo_name(rng)
            pushed = _push(rng, now)
            repo_rng = Random(name) if rng.random() < 0.7 else rng
            language = repo_rng.choice([*LANGUAGES, None])
            description = _generate_description(repo_rng)
            feed = "Java" if is_large_poll else rng.choice(FEEDS)
            pushed_at = None if pushed is None else at(pushed)
            stars = rng.choice(STARS)
            rows.append(
                (at(now), poll_id, feed, name, language, stars, pushed_at, description)
            )
    return _add_duplicates(rng, _assign_out_of_order_ids(rng, rows))


def _generate_page_item(rng: Random, now: float) -> dict:
    fields = item(
        _generate_repo_name(rng),
        rng.choice([*LANGUAGES, None]),
        rng.choice([*STARS, None]),
        _push(rng, now),
        _generate_description(rng),
    )
    sampled_fields = {
        key: value for key, value in fields.items() if rng.random() > 0.04
    }
    return {"parent": item("nested/decoy"), **sampled_fields}


def _generate_search_pages(rng: Random) -> list[tuple]:
    rows = []
    for i, now in enumerate(_generate_timestamps(rng, 35)):
        for feed in rng.sample(FEEDS, 4):
            items = [_generate_page_item(rng, now) for _ in range(rng.randrange(6))]
            response = {
                "items": items,
                "incomplete_results": rng.choice([True, False, None]),
            }
            body = json.dumps(
                response, indent=rng.choice([None, 1]), ensure_ascii=i % 2
            )
            if i == 0 or rng.random() < 0.4:
                body = rng.choice(MALFORMED_BODIES)
            rows.append((i**2 - 50, at(now), feed, body))
    return _add_duplicates(rng, rows)


def _generate_wire_lines(rng: Random) -> list[tuple]:
    rows = []
    for now in _generate_timestamps(rng, 110):
        for _ in range(rng.choice([1, 2, 3, 4, 25])):
            description = _generate_description(rng) or " "
            value = f"{rng.choice(LANGUAGES)},{rng.choice(STARS)},{description}"
            rows.append(
                (at(now), rng.choice(EDGE_CASE_LINES) if rng.random() < 0.1 else value)
            )
    return _assign_out_of_order_ids(rng, rows)


def _generate_result_posts(rng: Random) -> list[tuple]:
    rows = []
    for now in _generate_timestamps(rng, 40):
        for result in rng.choices(RESULTS, k=5):
            labels = rng.choices(LANGUAGES, k=rng.choice([1, 3, 12]))
            values = [rng.randrange(-5, 40) for _ in labels]
            if result.value_type == "double":
                values = [rng.choice([value, value / 7]) for value in values]
            document = {
                result.value_key: values,
                result.label_key: labels,
                "sender": "extra",
            }
            document["C_time"] = rng.choice([None, [], ["10:00:00"], ["23:59:00"] * 20])
            invalid_payloads = [
                None,
                json.dumps(document)[:-1],
                json.dumps({**document, result.value_key: [*values, 1]}),
                json.dumps({**document, result.label_key: [None, *labels[1:]]}),
                json.dumps({result.label_key: [], result.value_key: []}),
                json.dumps({"Gowords": labels, "count": values}),
            ]
            payload = (
                rng.choice(invalid_payloads)
                if rng.random() < 0.25
                else json.dumps(document)
            )
            rows.append(
                (at(now // 1), rng.choice([result.name] * 15 + ["Totals"]), payload)
            )
    return _assign_out_of_order_ids(rng, rows)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    posts = _generate_result_posts(rng)
    load_times = [at(now - 30) for now in _generate_timestamps(rng, 40)] + [
        post[1] for post in posts[::3]
    ]
    tables = {
        "observations": _generate_observations(rng),
        "search_pages": _generate_search_pages(rng),
        "wire_lines": _generate_wire_lines(rng),
        "result_posts": posts,
        "dashboard_loads": list(enumerate(load_times)),
        "tracked_languages": TRACKED_LANGUAGES,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
