"""Small synthetic input tables with edge cases and deliberately corrupt records."""

import json
from datetime import datetime, timedelta
from random import Random

from tests.building import MOSCOW_OFFSET, body, card

# "～" sorts before "😀" by code point but after it in UTF-16. "A B" + "C" and "A" + "B C" share a label.
BRANDS = ["Tavrelio", "tavrelio", "Tavrelio ", "Ёлка", "A", "A B", "", "～", "😀"]
WATCHED_BRANDS = ["Tavrelio", "Tavrelio", "Ёлка", "ёл ка", "A", "😀", "7", "Never seen"]
COMPETITOR_BRANDS = [f"Rival {i}" for i in range(8)] + ["ЁЛКА", "TAV RELIO"]
NAMES = [
    *[
        "C",
        "B C",
        "",
        " ",
        "й",
        "и\u0306",
        'it\'s "so" \\ 100%\t😀\n',
        "long " * 7000 + "end",
    ],
    *[
        "красная шапка из шерсти",
        "Из Шерсти  КРАСНАЯ шапка",
        "красная\tшапка из шерсти XL",
        "красная шапка из льна",
    ],
]
CITIES = ["Альтоград", "Нижний Тавель", "альтоград", "Бельмирск"]
PHRASES = [
    "hat",
    "Hat",
    "h at",
    "a&b=c#d+e%20*~",
    "`a.b`",
    "product",
    "",
    "line\nfeed",
    "%s {xinfo} $1",
]

# Run times around the dashboard's date range boundaries, the models' cutoff and a DST transition.
RUNS = [
    *[
        datetime(2025, 2, 23, 23, 59, 59, 999999),
        datetime(2025, 2, 24),
        datetime(2025, 3, 1),
        datetime(2025, 3, 10),
    ],
    *[
        datetime(2025, 3, 8) + timedelta(hours=hour, seconds=1)
        for hour in range(80)
        if hour % 11 < 9
    ],
    *[
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 25, 5, 0, 0, 1),
        datetime(2012, 7, 1, 12),
    ],
]

EDGE_CASE_SIZES = [
    None,
    [],
    [{"price": {"basic": 100500.0}}],
    [{"price": {"basic": -2500}}],
    [{"price": {"basic": 0}}],
]
INVALID_SIZES = [
    *[
        {},
        "",
        "[]",
        "null",
        0,
        False,
        [None],
        [{}],
        [[1]],
        {"0": {"price": {"basic": 1}}},
        [{"price": 5}],
    ],
    *[
        [{"price": {"basic": basic}}]
        for basic in (None, "100500", True, [1], 2147483647500, 1e30)
    ],
]
EDGE_CASE_IDS = [
    None,
    "7",
    7.5,
    7.0,
    1e16,
    1e-30,
    True,
    [7],
    2**63,
    2**63 - 1,
    -(2**63),
]
INVALID_BODIES = [
    *[
        None,
        "",
        " ",
        "<html>",
        "[]",
        "null",
        '"products"',
        '{"products": [{"brand": "A"',
        "{'products': []}",
    ],
    *[
        '{"products": null}',
        '{"products": {}}',
        '{"products": "[]"}',
        '[{"products": []}]',
    ],
    *[
        body(card("C", "A", 1000)) + trailing
        for trailing in (" x", "]", "}", ",{}", "{}")
    ],
    *[
        body(card("C", "A", 1000), bad_card)
        for bad_card in (None, 7, "card", [], {}, {"Brand": "A"}, {"brand": "A"})
    ],
    *[body({"name": "C", "brand": "A", "sizes": sizes}) for sizes in INVALID_SIZES],
    body({"name": "C", "brand": "A", "sizes": [{}]}, {"brand": "A"}),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "positions": _generate_positions(rng),
        "search_responses": _generate_search_responses(rng),
        "geo_responses": _generate_geo_responses(rng),
        "gazetteer": [
            (city, 50.5 + i, 30.25)
            for i, city in enumerate([*CITIES[:3], "Silent", "Unwatched"])
        ],
        "watch_cities": [*CITIES, CITIES[0], "Silent", ""],
        "watch_queries": [*PHRASES[:-2], PHRASES[-1], "hat", "never\nhit", "neverhit"],
        "watch_brands": WATCHED_BRANDS,
        "run_logs": _generate_run_logs(rng),
        "ad_campaigns": _generate_campaigns(rng),
    }


def _generate_positions(rng: Random) -> list[tuple]:
    placements = [
        [rng.choice(values) for values in (NAMES, BRANDS, PHRASES, CITIES)]
        for _ in range(150)
    ]
    placements += [
        [name, "Tavrelio", "hat", city] for name in NAMES for city in CITIES[:2]
    ]
    rows = []
    for _ in range(6000):
        # Simulate data skew: one placement accounts for a third of all rows.
        name, brand, query, city = (
            placements[-1] if rng.random() < 1 / 3 else rng.choice(placements)
        )
        position = rng.choice(
            [0, 1, 2, 9, 10, 11, 100, 101, 200, 201, rng.randint(1, 30)]
        )
        price = rng.choice([-5, -1, 0, 1, 100, 100, 100, 105, 2**31 - 1])
        run = RUNS[min(rng.randrange(len(RUNS)), rng.randrange(len(RUNS) + 20))]
        values = (name, brand, position, price, run, query, city)
        row = tuple(None if rng.random() < 0.03 else value for value in values)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_card(rng: Random, phrase: str) -> dict:
    listing_id = PHRASES.index(phrase) ** 2 + rng.randrange(14)
    brand = [*BRANDS, *COMPETITOR_BRANDS][
        listing_id * 7 % len(BRANDS + COMPETITOR_BRANDS)
    ]
    base_card = card(
        f"item {listing_id}",
        brand,
        *rng.choices([500, 1499, 100500, 101500], k=rng.randint(1, 3)),
        id=listing_id,
    )
    overrides = [
        {"id": rng.choice(EDGE_CASE_IDS)},
        {"id": listing_id + 1},
        {"name": rng.choice([None, "", 5, {"ru": "x"}, NAMES[6]])},
        {"brand": rng.choice([None, 7, True, ["A"], {"name": "A"}])},
        {"sizes": rng.choice(EDGE_CASE_SIZES)},
        {
            "sizes": base_card["sizes"]
            + [
                rng.choice(
                    [None, {}, {"price": {"basic": "1"}}, {"price": {"basic": -1}}]
                )
            ]
        },
        {"brand": "Rival 0", "sizes": rng.choice(INVALID_SIZES)},
        {
            rng.choice(["Name", "a.b", "", "ключ"]): rng.choice(
                [None, 1.5, -1, False, "t", {}, []]
            )
        },
    ]
    return base_card | (rng.choice(overrides) if rng.random() < 0.15 else {})


def _generate_search_responses(rng: Random) -> list[tuple]:
    rows = []
    invalid_bodies = iter(INVALID_BODIES)
    for run_index, run in enumerate(RUNS[-8:]):
        for city, phrase, page in (
            (c, q, p) for c in CITIES for q in PHRASES for p in (0, 1, 2, 3)
        ):
            attempts = (
                rng.choice([0, 1, 1, 1, 2, 3])
                if page in (1, 2) and run_index != 3
                else int(rng.random() < 0.1)
            )
            for attempt in range(attempts):
                cards = [_generate_card(rng, phrase) for _ in range(rng.randrange(9))]
                text = json.dumps(
                    {"total": 9, "products": cards}, indent=rng.choice([None, 1])
                )
                nonfatal_responses = [
                    (200, " {} "),
                    (429, "<html>"),
                    (206, text),
                    (500, None),
                ]
                status, text = rng.choice([(200, text)] * 9 + nonfatal_responses)
                superseded_or_out_of_range = attempt < attempts - 1 or page not in (
                    1,
                    2,
                )
                if superseded_or_out_of_range or (
                    run_index == 2 and city == CITIES[-1]
                ):
                    status, text = rng.choice(
                        [(status, text), (None, None), (200, "<html>")]
                    )
                elif run_index < 2:
                    status, text = 200, next(invalid_bodies, text)
                fetched_at = (
                    run
                    - MOSCOW_OFFSET
                    + timedelta(seconds=rng.choice([-1, 599, 600, rng.random() * 4000]))
                )
                row = (
                    len(rows) - 50,
                    run,
                    city,
                    phrase,
                    page,
                    status,
                    text,
                    None if status else "reset",
                    fetched_at,
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [rows[len(rows) // 2]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_geo_responses(rng: Random) -> list[tuple]:
    valid = [
        (200, json.dumps({"xinfo": xinfo}))
        for xinfo in ("dest=1", "zone=я &dest=2\n", " ", "%s$1")
    ]
    invalid = [(None, None), (503, '{"xinfo": "dest=1"}')] + [
        (200, text)
        for text in (
            None,
            "<html>",
            '{"xinfo": 5}',
            '{"xinfo": ""}',
            '{"a": {"xinfo": "x"}}',
            '{"xinfo": "x"} x',
        )
    ]
    requests = [
        (run, city)
        for run in RUNS[-9:]
        for city in [*CITIES, "Unwatched"]
        for _ in range(rng.randint(1, 2))
    ]
    return [
        (i, run, city, *rng.choice(valid * 4 + invalid), None)
        for i, (run, city) in enumerate(requests)
    ]


def _generate_run_logs(rng: Random) -> list[tuple]:
    messages = [
        *[
            "resolving cities",
            "cities resolved",
            "fetching pages",
            "collected 0 rows",
            "inserted 0 rows",
        ]
        * 2,
        *[
            "collected 07 rows",
            "inserted 7 rows",
            "page failed: status 503",
            "run finished in 2.50 s",
        ],
        *[
            "run finished in 3 s",
            "collected 5 rows ",
            "Collected 5 rows",
            "inserted ٣ rows",
            "collected -1 rows",
            "",
        ],
        "2025-03-09 02:30:00,000 INFO [Job]: collected 9 rows",
    ]
    headers = ["{} INFO [Job]: "] * 20 + [
        "{} WARNING [Store]: ",
        "{} ERROR [Job]: ",
        "{} DEBUG [Job]: ",
    ]
    headers += [
        "{} INFO [Job1]: ",
        " {} INFO [Job]: ",
        "2025-02-30 10:00:00,000 ERROR [Job]: ",
        "",
    ]
    files = [
        (run, f"{run:%Y-%m-%d_%H-%M}.txt") for run in [*RUNS[-6:], datetime(2025, 4, 1)]
    ]
    files += [
        (RUNS[0], name)
        for name in (
            "cron.log",
            "2025-13-01_00-00.txt",
            "2025-03-09",
            "2025-03-09_02-30.txt\n",
        )
    ]
    rows = []
    for worker in range(6):
        for run, name in files:
            for line_no in range(1, rng.choice([2, 8, 25])):
                logged_at = run + timedelta(
                    seconds=rng.choice([0, 60, 60.001, rng.randrange(200)])
                )
                line = rng.choice(headers).format(
                    f"{logged_at:%Y-%m-%d %H:%M:%S,%f}"[:-3]
                ) + rng.choice(messages)
                rows += [(worker, name, line_no, line)] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _generate_campaigns(rng: Random) -> list[tuple]:
    rows = []
    for i in range(150):
        brand, phrase = (
            ("Tavrelio", "hat")
            if i % 3 == 0
            else (rng.choice(BRANDS), rng.choice(PHRASES))
        )
        name = rng.choice([None, NAMES[-1], rng.choice(NAMES)])
        city = rng.choice([None, *CITIES[:2]])
        ends_at = rng.choice([None, datetime(9999, 12, 31), *rng.sample(RUNS, 6)])
        rows.append(
            (
                i - 5,
                brand,
                name,
                phrase,
                city,
                rng.choice(RUNS[::3]),
                ends_at,
                rng.choice([None, 0, 999]),
            )
        )
    return rows
