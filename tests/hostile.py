"""Small adversarial tables with collisions, ties, duplicates, nulls and malformed values.

All names, addresses and corrupted text are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime

from kinfold.model import FEED_COLUMNS

# Each value is sampled from TYPICAL_VALUES 75% of the time, and otherwise from EDGE_CASE_VALUES.
TYPICAL_VALUES = {
    "name": ["Ann Lee", "Ann Lee", "Bo Kay", "Cy Dorn", "Di Marsh", "Ed Pfister", None],
    "email_address": [
        *["info@oak.example"] * 4,
        "ann.lee@oak.example",
        "ann.lee@oak.example",
        "bkay@elm.example",
        *(f"user{n}@elm.example" for n in range(8)),
        None,
    ],
    "phone_number": [*(f"555-010-00{n:02d}" for n in range(12)), "-42", None],
    "title": ["Buyer", "VP, Sales", None],
    "company_name": ["Oak", "Oak", "Elm Works", "Fir Outfitters", "Ash", None],
    "company_domain": [
        "oak.example",
        "oak.example",
        "elm.example",
        "fir.example",
        None,
    ],
    "created_at": ["2021-05-05", "2022-01-31", "2023-07-07", None],
    "updated_at": ["2022-12-01", "2023-01-15", "2024-10-01", "2024-12-30", None],
    "favorite_color": ["red", "Blue", None],
    "country": ["US", "DE", "NA", None],
    "company_industry": ["Retail", "Energy", "Food, Drink"],
    "company_employees": ["10", "9", "250"],
    "company_revenue": ["1000", "3000000000"],
    "ip_address": [*(f"10.0.0.{n}" for n in range(14)), None],
    "intent_signals": ['["demo"]', '["pricing", "demo", "demo"]', "[]", None],
    "do_not_call": [*["FALSE"] * 12, "TRUE", None],
}
EDGE_CASE_DATES = [
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1923-01-15",
        "9999-12-31",
        "2023-02-30",
    ),
    *("2023-1-5", "2023-01-15 ", "2023-01-15\n", "01/15/23", "２０２３-01-15", "null"),
]
EDGE_CASE_NUMBERS = [
    *("-1", "0", "-0", "007", "+5", " 5", "5\n", "250.0", "12,000", "٣", "NaN"),
    *("2147483647", "2147483648", "-2147483648", "9223372036854775808", "0" * 25 + "1"),
]
EDGE_CASE_VALUES = {
    "name": [
        *(
            "ann lee",
            "Lee, Ann",
            "Ann Lee ",
            " Ann Lee",
            "Ann\xa0Lee",
            "Anne Lee",
            "Ann Lea",
        ),
        *(
            "Nan Lee",
            "Änn Lee",
            "A\u0308nn Lee",
            "Анн Ли",
            "Ann 𐐨ee",
            "Ann ｚee",
            "O'Brien",
        ),
        *(
            'Bo "B" Kay',
            "Ed Pister",
            "N/A",
            "N/A ",
            "N/a",
            "NA",
            "",
            " ",
            "🌿",
            "Ann Lee\n",
        ),
    ],
    "email_address": [
        *(
            "INFO@oak.example",
            "info@oak.example ",
            " info@oak.example",
            "a@b@c",
            "@oak.example",
        ),
        *("nobody", "a b@oak.example", "N/A", "NA", "", "ann@oak.example"),
    ],
    "phone_number": [
        *(
            "(555) 010-0001",
            "+1-555-010-0001x12",
            "555-010-0002X9",
            "000-000-0000",
            "12345",
        ),
        *("x5550100001", "-nan", "-", " -5", "N/A", "NA", "555-010-\n0003"),
    ],
    "title": [
        'say "hi"',
        "a\\b",
        'a\\"b',
        "two\nlines",
        "cr\rlf\r\n",
        " pad ",
        "é" * 256,
        "#N/A",
    ],
    "company_name": [
        *(
            "OAK",
            "Oak ",
            "Oak, Inc.",
            "Inc",
            "Elm Works LLC",
            "Fir Outfitter",
            "Firs Outfitters",
        ),
        *("NA", "N/A", "", "Société"),
    ],
    "company_domain": [
        *(
            "www.oak.example",
            "https://www.oak.example/a",
            "HTTP://OAK.example",
            " oak.example ",
        ),
        *("www.www.oak.example", "www.http://oak", "/path", "www.", "NA"),
        *(f"site{n}.example" for n in range(8)),
    ],
    "created_at": EDGE_CASE_DATES,
    "updated_at": EDGE_CASE_DATES,
    "favorite_color": ["NA", "None", ""],
    "country": ["N/A", "unknown", "a/b=c"],
    "company_industry": ["NA", None],
    "company_employees": EDGE_CASE_NUMBERS,
    "company_revenue": EDGE_CASE_NUMBERS,
    "ip_address": ["FE80::1", "fe80::1 ", "NA", ""],
    "intent_signals": [
        *(
            '["d\\u00e9mo", "démo"]',
            '["a\\"b", "a\\\\b"]',
            ' [ "x" ]\n',
            '[""]',
            '["demo",]',
        ),
        *(
            '["demo", 1]',
            '["demo", null]',
            "['demo']",
            '["demo"] x',
            '["cut',
            "demo",
            '"[]"',
        ),
        *('[["demo"]]', '{"a": "b"}', '["a\tb"]', '["\\ud83c\\udf3f"]', '["\\x41"]'),
    ],
    "do_not_call": [
        "true",
        "tRuE",
        "1",
        "0",
        "yes",
        " TRUE",
        "TRUE\n",
        "NA",
        *["no"] * 8,
    ],
}
EXTREME_IDS = [-(2**63), 2**63 - 1, 2**53 + 1, 0]

# (version ID, feed, day modified, day observed). Covers a tie, a late arrival and an unknown feed.
VERSIONS = [
    (1, "crm", 5, 5),
    (2, "acme", 6, 10),
    (3, "rapid", 7, 7),
    (4, "crm", 12, 12),
    (5, "crm", 14, 17),
    (7, "acme", 22, 22),
    (6, "acme", 22, 23),
    (8, "rapid", 27, 27),
    (9, "rapid", 18, 30),
    (10, "crm", 28, 28),
    (11, "other", 9, 9),
]
EMPTY_VERSION = 4
MALFORMED_VERSIONS = {1, 10}


def _rows(rng, feed, count):
    """Generate ``count`` random rows, plus another 10% that duplicate the first two."""
    columns = FEED_COLUMNS[feed]
    rows = [
        {
            column: rng.choice(
                (EDGE_CASE_VALUES if rng.random() < 0.25 else TYPICAL_VALUES)[column]
            )
            for column in columns
        }
        for _ in range(count)
    ]
    shared_values = {
        "email_address": "info@oak.example",
        "company_name": "Oak",
        "phone_number": "-1",
    }
    rows[0].update(shared_values, name="Ann Lee")
    return rows + [dict(rows[n % 2]) for n in range(count // 10)]


def _snapshots(rng, feed):
    rows, snapshot = [], _rows(rng, feed, 40)
    feed_versions = [
        version for version, version_feed, *_ in VERSIONS if version_feed == feed
    ]
    for version in [*feed_versions, 11]:
        snapshot = [row for row in snapshot if rng.random() < 0.85] + _rows(
            rng, feed, 5
        )
        if version not in MALFORMED_VERSIONS:
            edge_cases = {*EDGE_CASE_DATES, *EDGE_CASE_NUMBERS}
            snapshot = [
                {k: None if v in edge_cases else v for k, v in row.items()}
                for row in snapshot
            ]
        if version != EMPTY_VERSION:
            rows += [{"version_id": version, **row} for row in snapshot]
    return rows


def _csv_line(values, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue()[:-2]


def _csv_lines(rng):
    malformed_lines = [
        "",
        'a"b,c',
        '"open',
        '"a"b,c',
        ' "a",b',
        "," * 20,
        "short,line",
        '""',
        ",",
        " ",
    ]
    files = []
    for feed, columns in FEED_COLUMNS.items():
        header = ",".join(columns)
        for first_line, quoting, count in (
            (header, csv.QUOTE_MINIMAL, 30),
            ("\ufeff" + header, csv.QUOTE_ALL, 20),
            ("\ufeff\ufeff" + header, csv.QUOTE_MINIMAL, 2),
            (None, csv.QUOTE_MINIMAL, 2),
        ):
            data_lines = [
                _csv_line(row.values(), quoting) for row in _rows(rng, feed, count)
            ]
            files.append((feed, [first_line, *data_lines, *malformed_lines]))
    files.append(("other", [",".join(FEED_COLUMNS["crm"]), "Ann Lee"]))
    lines = [
        {"file_id": file_id, "feed": feed, "line_no": line_no, "line_text": text}
        for file_id, (feed, file_lines) in enumerate(files)
        for line_no, text in enumerate(file_lines, 1)
        if text is not None
    ]
    return lines + lines[::7]


def make_adversarial_tables(seed):
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    tables = {}
    for feed, count in (("crm", 70), ("acme", 60), ("rapid", 140)):
        rows = _rows(rng, feed, count)
        record_ids = EXTREME_IDS + rng.sample(
            range(1, 500), len(rows) - len(EXTREME_IDS)
        )
        rng.shuffle(record_ids)
        tables[f"{feed}_feed"] = [
            {"record_id": i, **row} for i, row in zip(record_ids, rows, strict=True)
        ]
        tables[f"{feed}_snapshots"] = _snapshots(rng, feed)
    tables["feed_versions"] = [
        {
            "version_id": version,
            "feed": feed,
            "modified_at": datetime(2025, 1, modified_day),
            "observed_at": datetime(2025, 1, observed_day),
        }
        for version, feed, modified_day, observed_day in VERSIONS
    ]
    tables["csv_lines"] = _csv_lines(rng)
    rapid_ids, crm_ids = (
        [999, *(row["record_id"] for row in tables[table_name][:14])]
        for table_name in ("rapid_feed", "crm_feed")
    )
    tables["pair_reviews"] = [
        {
            "review_id": review_id,
            "rapid_id": rng.choice(rapid_ids),
            "crm_id": rng.choice(crm_ids),
            "reviewed_at": datetime(2025, 3, rng.choice([1, 10, 20])),
            "same_person": rng.choice([True, False, None]),
        }
        for review_id in range(200)
    ]
    return tables
