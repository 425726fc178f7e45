"""Small raw tables covering the edge cases that their schemas allow. All data is synthetic.

They include nulls in every nullable column, ties, duplicates, non-finite amounts, boundary values
for each rule, deliberately corrupted files, and skewed keys that account for a third of all rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_raw_table

NAN, INFINITY = float("nan"), float("inf")
MICROSECOND = timedelta(microseconds=1)
# Falls in the North American DST gap, which exposes any conversion through a local time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

USER_IDS = [*range(1, 24), -7, 2**40]
ARTICLE_IDS = [*range(1, 15), -3, 2**35]
UPDATE_TIMESTAMPS = [
    None,
    DST_GAP_TIMESTAMP,
    *(datetime(2025, 1, 1) + timedelta(n) for n in range(0, 90, 6)),
]
LOCATIONS = [
    None,
    "",
    " ",
    "Aston",
    "ASTON ",
    "Ödby",
    "ödby",
    "Nor, Upper",
    "\U0001f989",
    "～",
]
CATEGORIES = [None, "", "sport", "sport", "Sport ", "news", "news", "NEWS", "culture"]
TITLES = [
    None,
    "",
    ' a, "b" ',
    "back\\slash\\",
    "two\nlines",
    "cup final",
    "Vote Count",
    "ヴォルミ",
]
REFERRERS = [
    None,
    "",
    "no link",
    " https://made-up.example/é b",
    "HTTP://me@Made-Up.example:80?q",
]
AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -2.675,
    1.005,
    *(7.31 * n for n in range(1, 30)),
]

HEADER = "user_id,location,account_status,updated_at"
USER_FILES = [
    f"{HEADER}\n1,Aston,active,2025-03-09 02:30:00\n1,Aston,active,2025-03-09 02:30:00\n",
    f'\ufeff{HEADER}\r\n007,"Nor, ""Upper""",,\r\n\r\n -5 , Ödby ,"",2024-02-29 23:59:59\r\n',
    f'{HEADER}\n1,a"b,x,\n2,"a"b,x,\n3,"open,x,\n4,a\n5,a,b,,extra\n,,,\n \n"6","""",x,',
    f"{HEADER}\nn/a,a,b,never\n+7,a,b,\n1.0,a,b,\n ,a,b,\n9223372036854775808,a,b,\n٣,a,b,",
    f"{HEADER}\n-9223372036854775808,a,b,\n1,a,b,2025-02-29 00:00:00\n1,a,b,2025-01-01 24:00:00",
    f"{HEADER}\n1,a,b,2025-1-1 00:00:00\n1,a,b,2025-01-01\n1,a,b, 2025-01-01 00:00:00",
    " UPDATED_AT , User_Id ,user_id\n,8,second\n",
    "location,score,flag,day,code,blank\nAston,1.5,TRUE,2025-01-31,00.5,\nÖdby,-2,false,,7,",
    HEADER,
    "",
    "\n1,a,b,\nlone",
]

ARTICLE = {
    "article_id": 1,
    "author_id": 2,
    "title": 'a "b"\né',
    "publish_date": "2024-02-29",
}
MISTYPED_ARTICLE = {
    "article_id": "1",
    "author_id": 2.0,
    "title": 3,
    "category": True,
    "language": ["en"],
}
ARTICLE_FILES = [
    json.dumps(
        {**ARTICLE, "tags": ["b", "a"], "source": {"system": "desk", "revision": -4}}
    ),
    json.dumps([ARTICLE, ARTICLE, {}], indent=2),
    json.dumps(
        [
            MISTYPED_ARTICLE,
            {"tags": ["a", 1], "source": "desk", "publish_date": "2025-02-30"},
        ]
    ),
    json.dumps(
        [{"tags": [], "article_id": 2**63}, {"tags": "a", "publish_date": "2025-1-2"}]
    ),
    json.dumps(
        {"tags": ["a", None], "source": {"system": 1, "revision": "2"}, "TITLE": "x"}
    ),
    "[]",
    "",
    "7",
    "null",
    '[{"article_id": 1}, 2]',
    '[{"article_id": 1}, null]',
    '[[{"article_id": 1}]]',
    '[{"article_id": 1}',
    '{"article_id": 1}\n{"article_id": 2}',
    '{"article_id": 1},{"article_id": 2}',
    '{"article_id": 1},"x"] trailing',
    "{'article_id': 1}",
]
OTHER_FILES = {
    "_SUCCESS": "",
    ".dim_users.csv": "x",
    "Dim Users.CSV": "x",
    "dim_users.v2.csv": "é",
    "Über--File.tar.Parquet": "x",
    "README": "x",
    "trailing.": "x",
    "dim_articles.csv": "",
    "archive/dim_users.csv": HEADER,
}


def write_edge_case_tables(output_dir: Path, seed: int = 5) -> None:
    rng = random.Random(seed)
    tables = {
        "raw_users": _make_users(rng, 90, USER_IDS),
        "panel_users": _make_users(rng, 7, [1, 12]),
        "raw_authors": _make_authors(),
        "raw_ads": _make_ads(),
        "raw_articles": _make_articles(rng, 50, ARTICLE_IDS),
        "article_updates": [
            (*row, rng.choice([2, 5]))
            for row in _make_articles(rng, 25, [*ARTICLE_IDS[:6], 97, 98])
        ],
        "page_views": _views(rng),
        "ad_reports": _make_ad_reports(rng),
        "landing_files": _make_landing_files(),
        "user_snapshots": _make_users(random.Random(seed), 30, USER_IDS),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_raw_table(
                table,
                rows[part::3],
                output_dir / f"{table}.parquet" / f"{part}.parquet",
            )


def _pick_skewed_value(rng: random.Random, values: list):
    """Return the first value a third of the time, otherwise a random value or ``None``."""
    return values[0] if rng.random() < 1 / 3 else rng.choice([None, *values])


def _make_users(rng: random.Random, count: int, ids: list[int]) -> list[tuple]:
    statuses = [None, "active", "active", "closed", "Closed"]
    choices = (LOCATIONS, statuses, UPDATE_TIMESTAMPS, [1, 3, 4])
    rows = [
        (_pick_skewed_value(rng, ids), *map(rng.choice, choices)) for _ in range(count)
    ]
    return [
        *rows,
        *rows[:3],
        (None, "Aston", "closed", None, 1),
        (77, None, "closed", None, 3),
    ]


def _make_authors() -> list[tuple]:
    return [
        (1, "O'Made/Up", "News", "EN ", None),
        (1, "O'Made/Up", "Sport", "en", None),
        (2, "", None, "", DST_GAP_TIMESTAMP),
        (3, "Old Name", "News", "de", None),
        (3, " 007", "News", "de", DST_GAP_TIMESTAMP),
        (4, None, "News", None, None),
        (5, "Writes Nothing", "News", "fr", None),
        (None, "No Id", "News", "fr", None),
    ]


def _make_ads() -> list[tuple]:
    return [
        (1, "banner", "100% A=B", "image", None),
        (2, "video", "Früh & Co, Ltd ", "text", DST_GAP_TIMESTAMP),
        (2, "video", "Früh & Co, Ltd ", None, DST_GAP_TIMESTAMP),
        (3, "Video", "100% a=b", "text", None),
        (4, None, "", None, None),
        (23, "banner", None, "image", None),
        (None, "native", "No Id", "text", None),
    ]


def _make_articles(rng: random.Random, count: int, ids: list[int]) -> list[tuple]:
    publish_dates = [None, date(2024, 12, 31), date(2025, 2, 20), date(2025, 3, 15)]
    languages = [None, "", "en", "EN", "de "]
    choices = (
        [None, 1, 1, 2, 3, 4, 9],
        TITLES,
        CATEGORIES,
        publish_dates,
        languages,
        UPDATE_TIMESTAMPS[:4],
    )
    rows = [
        (_pick_skewed_value(rng, ids), *map(rng.choice, choices)) for _ in range(count)
    ]
    return [*rows, *rows[:3], *((None, *row[1:]) for row in rows[:2])]


def _views(rng: random.Random) -> list[tuple]:
    thresholds = [timedelta(minutes=-5), timedelta(days=1), timedelta(days=30)]
    delays = [
        threshold + offset * MICROSECOND
        for threshold in thresholds
        for offset in (-1, 0, 1)
    ]
    gaps = [timedelta(seconds=n) for n in (0, 5, 60, 600, 1800, 1800.000001)]
    rows = []

    def add_view(user_id, article_id, event_time: datetime) -> None:
        delay = rng.choice(delays) if rng.random() < 0.15 else timedelta(seconds=2)
        invalid_time = rng.choice(
            [None, datetime(1969, 12, 31, 23, 50), datetime(2035, 1, 1)]
        )
        user_device_id = None if user_id is None else user_id // 3
        shared_device_id = 500 if user_id in (1, 9, None) else None
        rows.append(
            (
                len(rows) * 7 % 2003,
                user_id,
                article_id,
                _pick_skewed_value(rng, [1, 2, 3, 4, 23, 99, None]),
                invalid_time if rng.random() < 0.03 and user_id != 2 else event_time,
                rng.choice([None, -1, 0, 29, 30, 75, 140, 300, 301]),
                rng.choice([None, NAN, -0.5, 0.0, 74.99, 75.0, 100.0, 100.01]),
                rng.choice([None, 0, 0, 1, 1, 2]),
                rng.choice([None, user_device_id, user_device_id, shared_device_id]),
                rng.choice(REFERRERS),
                event_time + delay,
            )
        )

    start_times = [
        *UPDATE_TIMESTAMPS[1:],
        datetime(2025, 2, 16, 23, 45),
        datetime(2025, 3, 14, 23, 59, 58),
    ]
    for _ in range(150):
        user_id = _pick_skewed_value(rng, [*USER_IDS, 99])
        event_time = rng.choice(start_times) + timedelta(
            hours=rng.choice([0, 0, 1, 6, 30])
        )
        for _ in range(rng.randint(1, 7)):
            add_view(
                user_id, _pick_skewed_value(rng, [*ARTICLE_IDS, 97, 99]), event_time
            )
            event_time += rng.choice(gaps)
    for second in [*range(0, 57, 3), 60, 60, 63.000001, 130]:
        add_view(2, 12, datetime(2025, 2, 3, 9, 59, 30) + timedelta(seconds=second))
    add_view(23, 1, DST_GAP_TIMESTAMP)
    add_view(23, 55, DST_GAP_TIMESTAMP + timedelta(seconds=1))
    return [*rows, *rows[:20], *[rows[30]] * (len(rows) // 2)]


def _make_ad_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for report_id in range(500):
        event_date = date(2025, 2, 22) + timedelta(
            days=rng.choice([0, 1, 5, 6, 7, 8, 14, 15, 21, 22])
        )
        arrival_time = datetime.combine(event_date, datetime.min.time()) + timedelta(
            rng.choice([-1, 1, 1, 9])
        )
        rows.append(
            (
                report_id,
                _pick_skewed_value(rng, [1, 2, 3, 4, 23, 99]),
                _pick_skewed_value(rng, [*ARTICLE_IDS[:7], 96, 98]),
                None if rng.random() < 0.04 else event_date,
                rng.choice([None, -5, 0, 3, 32, 500, 1000, 1000]),
                rng.choice([None, -1, 0, 1, 10, 20, 40, 250]),
                rng.choice(AMOUNTS),
                rng.choice(AMOUNTS),
                arrival_time,
            )
        )
    return [*rows, *rows[:10], *[rows[20]] * 250]


def _make_landing_files() -> list[tuple]:
    files = {f"d{n:02d}/dim_users.csv": text for n, text in enumerate(USER_FILES)}
    files |= {
        f"d{n:02d}/dim_articles.json": text for n, text in enumerate(ARTICLE_FILES)
    }
    files |= {f"d00/{name}": text for name, text in OTHER_FILES.items()}
    files["dim_users.csv"] = HEADER
    return [
        (path, UPDATE_TIMESTAMPS[1 + n % 4], text)
        for n, (path, text) in enumerate(files.items())
    ]
