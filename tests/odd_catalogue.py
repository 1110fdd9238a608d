"""A small test catalogue with many ties, nulls, boundary values, hot keys and malformed lines.

All names and corrupted lines are synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from reelbook.sources.layouts import LAYOUTS, TableLayout

INT_MAX = 2**31 - 1

TITLE_IDS = [f"tt{i}" for i in range(1, 701)]
PERSON_IDS = [f"nm{i}" for i in range(1, 121)]

TYPES = ["movie"] * 4 + ["tvSeries"] * 2 + ["short", "Movie", "", None]
GENRES = (
    ["Drama"] * 4
    + ["Comedy"] * 2
    + ["War", "Music", "drama", " Drama", "Épico", "～", "𝒜"]
)
YEARS = [
    1990,
    1995,
    1996,
    1997,
    2000,
    2005,
    2009,
    2010,
    2015,
    2019,
    2020,
    2021,
    2025,
] * 3 + [
    *(
        None,
        None,
        -5,
        -2_000_000_000,
        199,
        1899,
        1900,
        1989,
        1994,
        2001,
        2029,
        2030,
        INT_MAX,
    )
]
TITLE_NAMES = [
    *("Straße", "STRASSE", " blue  moon ", "Blue Moon", "Blue Moon", "é", "é", "𝒜𝒷"),
    *(
        '"Open quote',
        "#1",
        "back\\slash",
        "tab\there",
        "two\r\nlines",
        "nul\0",
        "",
        "  ",
        None,
    ),
]
PERSON_NAMES = [
    "Ada Vell",
    "Ada Vell",
    "ada vell",
    "Zoë Orm",
    "～",
    "𝒜",
    "Bo 'B' Tarn",
    "",
    None,
]
RATINGS = [
    "0.0",
    "1.0",
    "5.5",
    "7.0",
    "8.5",
    "8.6",
    "8.6",
    "8.7",
    "8.8",
    "9.0",
    "10.0",
    "12.5",
]
VOTES = [0, 0, -3, 1, 7, 9_999, 10_000, 10_000, 65_536, 70_000, 2_000_000_000, INT_MAX]
EDGE_CASE_FIELDS = [
    *(
        "",
        "\\N",
        "xx",
        " 7",
        "7 ",
        "7\n",
        "+7",
        "-0",
        "007",
        "7.",
        ".5",
        "7.25",
        "100",
        "1e3",
        "٧",
    ),
    *("2147483647", "2147483648", "-2147483640", ",", '"'),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    row_factories = dict(
        zip(LAYOUTS, (_make_title, _make_rating, _make_crew, _make_person))
    )
    tables = {}
    for layout, make_row in row_factories.items():
        ids = PERSON_IDS if layout.key == "nconst" else TITLE_IDS
        rows_by_id = {row_id: make_row(rng, row_id) for row_id in ids}
        tables[layout.table] = [
            row for row in rows_by_id.values() if rng.random() < 0.9
        ]
        release_rows = [
            row if rng.random() < 0.8 else make_row(rng, row[0])
            for row in rows_by_id.values()
        ]
        release_rows = [row for row in release_rows if rng.random() < 0.95]
        release_rows += rng.sample(release_rows, len(ids) // 10)
        release_rows += [
            make_row(rng, row_id) for row_id in rng.sample(ids, 10) + [ids[4]] * 40
        ]
        tables[f"{layout.table}_lines"] = _lines(rng, layout, release_rows)
    return {
        **tables,
        "rating_updates": _make_updates(rng),
        "task_timings": _make_timings(rng),
    }


def _make_list_text(chance: random.Random, values: list[str]) -> str | None:
    if chance.random() < 0.12:
        return chance.choice([None, None, "", ","])
    padding = chance.choice([[], [], [], [""], values[:1], ["", *values[-1:]]])
    return ",".join(values + padding)


def _make_title(chance: random.Random, tconst: str) -> tuple:
    genres = chance.choices(GENRES, k=chance.randint(1, 3))
    if chance.random() < 0.02:
        genres += [f"Niche{i}" for i in chance.sample(range(20), 14)]
    return (
        tconst,
        chance.choice(TYPES),
        chance.choice(TITLE_NAMES + TITLE_NAMES[:4] * 6),
        chance.choice(TITLE_NAMES),
        chance.choice([0] * 8 + [1, -1, 1999]),
        chance.choice(YEARS),
        chance.choice([None, chance.choice(YEARS)]),
        chance.choice([None, -1, 0, 1, 30, 30, 90, 91, 70_000, INT_MAX]),
        _make_list_text(chance, genres),
    )


def _make_rating(chance: random.Random, tconst: str) -> tuple:
    return tconst, Decimal(chance.choice(RATINGS)), chance.choice(VOTES)


def _make_crew(chance: random.Random, tconst: str) -> tuple:
    offset = chance.randrange(0, 96, 8)
    community = PERSON_IDS[offset : offset + 8]
    directors = chance.sample(community, chance.randint(1, 2))
    writers = chance.sample(community, chance.randint(1, 3))
    scenario_draw = chance.random()
    if scenario_draw < 0.33 and offset < 72:
        directors = [PERSON_IDS[0]]
    elif scenario_draw > 0.985:
        directors = chance.sample(PERSON_IDS[:72], 14)
        writers = chance.sample(PERSON_IDS[:72], 25)
    elif scenario_draw > 0.95:
        directors = writers = [
            chance.choice([*PERSON_IDS[100:], " nm1", "NM1", "nm999"])
        ]
    return tconst, _make_list_text(chance, directors), _make_list_text(chance, writers)


def _make_person(chance: random.Random, nconst: str) -> tuple:
    return (
        nconst,
        chance.choice(PERSON_NAMES),
        chance.choice([None, 1890, 1950, 1971, 2000, 2030, -INT_MAX]),
        chance.choice([None, None, 1940, 2020]),
        _make_list_text(chance, chance.sample(["director", "writer", "actor"], 2)),
        _make_list_text(chance, chance.sample(TITLE_IDS, chance.randint(1, 60))),
    )


def _lines(
    chance: random.Random, layout: TableLayout, rows: list[tuple]
) -> list[tuple]:
    lines = [layout.header, layout.key + " again", "", "", "\t\t"]
    for row in rows:
        fields = ["\\N" if value is None else str(value) for value in row]
        corruption_draw = chance.random()
        if corruption_draw < 0.2:
            fields[chance.randrange(len(fields))] = chance.choice(EDGE_CASE_FIELDS)
        elif corruption_draw < 0.23:
            fields = fields[: chance.randrange(1, len(fields))]
        elif corruption_draw < 0.25:
            fields.append("")
        lines.append("\t".join(fields))
    chance.shuffle(lines)
    numbered_lines = [
        (3 * position + 1, line)
        for position, line in enumerate([layout.header, *lines])
    ]
    return chance.sample(numbered_lines, len(numbered_lines))


def _make_updates(chance: random.Random) -> list[tuple]:
    """Generate update bursts around midnight, month ends and a DST change, with none in April."""
    start_times = [
        datetime(2025, 1, 31, 23),
        datetime(2025, 3, 9, 1),
        datetime(2025, 5, 31, 22),
    ]
    half_hour = timedelta(minutes=30)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    gaps = [
        timedelta(0),
        microsecond,
        timedelta(minutes=5),
        half_hour,
        half_hour,
        half_hour + microsecond,
    ]
    delays = [timedelta(seconds=2)] * 5 + [-half_hour, day, day + microsecond, 9 * day]
    update_ids = iter(chance.sample(range(-1000, 9000), 5000))
    updates = []
    for tconst in [TITLE_IDS[0]] * 70 + chance.choices(
        [*TITLE_IDS[:150], "tt0"], k=140
    ):
        published_at = chance.choice(start_times)
        rating = chance.choice(RATINGS)
        published_at += timedelta(hours=chance.choice([0, 0, 1, 7, 30, 200]))
        for _ in range(chance.randint(1, 12)):
            published_at += chance.choice(gaps)
            rating = chance.choice([rating, chance.choice(RATINGS)])
            values = [Decimal(rating), chance.choice(VOTES)]
            if chance.random() < 0.1:
                values[chance.randrange(2)] = None
            received_at = published_at + chance.choice(delays)
            updates.append(
                (next(update_ids), tconst, *values, published_at, received_at)
            )
    updates += chance.choices(updates, k=100) + updates[:1] * 200
    return chance.sample(updates, len(updates))


def _make_timings(chance: random.Random) -> list[tuple]:
    durations = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -2.5,
        0.1,
        0.1,
        12.5,
        1e9 + 0.5,
    ]
    rows = [
        (
            chance.choice([1, 1, 1, chance.randint(2, 12)]),
            chance.choice(["baseline", "baseline", "rewrite", "rewrite", "Rewrite"]),
            chance.choice(["Task 1", "Task 1", "Task 2", "task 2"]),
            chance.randint(-1, 5),
            chance.choice([chance.choice(durations), chance.uniform(1, 100)]),
        )
        for _ in range(800)
    ]
    rows += [(20, "baseline", "Task 1", 1, 0.0)] * 2 + [
        (20, "rewrite", "Task 1", 1, 0.1)
    ] * 3
    started_at = datetime(2025, 1, 1)
    return [(i, *row[:4], started_at, row[4]) for i, row in enumerate(rows)]
