"""Small synthetic input tables covering edge cases and malformed data."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np

from tests.support import days_after, make_weekly_series_rows, week_end_date
from tillcast.settings import AS_OF

N_WEEKS = 219
OPEN_DATE = date(2001, 5, 1)

SITES = [
    ("0001", OPEN_DATE, None, "Alder", "L130", "Market"),
    ("0002", OPEN_DATE, AS_OF + timedelta(days=1), "Birch", "L160", "Discount"),
    ("0003", OPEN_DATE, date(2019, 1, 1), "Cedar", "L130", "Discount"),
    ("0003", date(2019, 1, 2), None, "Alder", "L130", "Market"),
    ("0004", OPEN_DATE, None, "Birch", "L160", "Discount"),
    ("0004", OPEN_DATE, None, "Birch", "L160", "Discount"),
    ("0005", OPEN_DATE, AS_OF, "Alder", "L130", "Closing"),
    ("0006", AS_OF, None, "Alder", "L130", "Market"),
    ("0007", None, None, "Alder", "L130", "Market"),
    ("0008", OPEN_DATE, None, "Alder", "L160", "Market"),
    ("0009", OPEN_DATE, None, "Alder", "L130", None),
    ("0010", date(2022, 2, 1), None, "Alder", "L130", "market"),
    ("0011", OPEN_DATE, None, None, None, "Market"),
    ("4549", OPEN_DATE, None, "Alder", "L130", "Market"),
]

CLASSES = [
    ("dry", "Grocery", "Centre of Store"),
    ("tins", "Grocery", "Centre of Store"),
    ("tins", "Grocery", "Centre of Store"),
    ("buns", "Breads", "Bakery"),
    ("buns", "Cakes", "Bakery"),
    ("stray", "Grocery ", None),
    ("nameless", None, "Deli"),
]

ARTICLES = [
    (1, 100, "dry", "Rice"),
    (2, 200, "tins", 'Beans, "baked"'),
    (3, 200, "buns", "Brioche à l'ancienne"),
    (4, 300, "buns", None),
    (5, 300, "buns", "Listed anew"),
    (6, 400, None, "No class"),
    (7, 500, "unheard of", "Unknown class"),
    (8, None, "dry", "No code"),
    (9, None, "dry", "No code either"),
    (10, 600, "stray", ""),
    (11, 700, "nameless", ""),
    (12, 0, "dry", "Code zero"),
    (13, 2**63 - 1, "dry", "Largest code"),
    (14, 800, "dry", "Never sold"),
    (15, 800, "dry", "Never sold"),
]

COMMON_CODES = ["00000000000100", "00000000000200", "00000000000300"]
EDGE_CASE_CODES = [
    *(
        "100",
        " 00100  ",
        "0" * 30 + "100",
        "400",
        "500",
        "600",
        "700",
        "999",
        "000",
        str(2**63 - 1),
        str(2**63),
    ),
    *(None, "", "  ", "+100", "-100", "100.0", "1e2", "\t100", "100\n", "١٠٠", "N/A"),
]

EASTERS = [
    date(2018, 3, 31),
    date(2019, 4, 20),
    date(2020, 4, 11),
    date(2021, 4, 3),
    date(2022, 4, 16),
]
THANKSGIVINGS = [
    date(2018, 10, 6),
    date(2019, 10, 12),
    date(2020, 10, 10),
    date(2021, 10, 9),
]

ANOMALY_WINDOWS = [
    (date(2020, 3, 14), date(2020, 5, 23), None, "sales", None),
    (date(2021, 7, 1), date(2021, 7, 31), None, "units", None),
    (date(2021, 7, 1), date(2021, 7, 31), None, "Sales", 1),
    (date(2021, 8, 30), date(2021, 8, 1), None, "sales", 1),
    (date(2021, 8, 30), date(2021, 8, 1), None, "sales", None),
    (date(2021, 8, 2), date(2021, 8, 5), None, None, None),
    (week_end_date(30), week_end_date(33), 25.5, None, 1),
    (week_end_date(30), week_end_date(33), 25.5, None, 1),
    (
        week_end_date(32) - timedelta(days=3),
        week_end_date(36) + timedelta(days=6),
        -10.0,
        "sales",
        1,
    ),
    (week_end_date(36), week_end_date(36), math.nan, "sales", 1),
    (week_end_date(210), week_end_date(211), math.inf, "sales", 2),
    (week_end_date(216), date(9999, 12, 31), -40.0, "sales", 3),
    (date(1900, 1, 1), week_end_date(2), None, None, 3),
    (week_end_date(215), week_end_date(215), -1e6, "sales", 4),
    (week_end_date(10), week_end_date(20), None, "sales", 999),
]

# Deliberately malformed lines mixed with valid ones.
CSV_FILES = {
    1: [
        *(
            "DATE,Value",
            "2021-03-01,1.5",
            "3/2/2021,-2",
            '"03/03/2021","3.25"',
            ' " 2021-03-04" , 4 ',
            "",
            "   ",
        ),
        *(
            "2021-03-15,",
            '2021-03-16,""',
            "2021-03-01,1.5",
            "DATE,Value",
            "2021-02-30,1",
            "2/29/2021,1",
        ),
        *(
            "2020-02-29,007",
            "2021-3-1,1",
            "3/1/21,1",
            "13/1/2021,1",
            "2021-03-01,1,2",
            "2021-03-01,1,",
        ),
        *(
            "2021-03-01",
            ",",
            ",1",
            "2021-03-01,1.",
            "2021-03-01,.5",
            "2021-03-01,+1",
            "2021-03-01,1e3",
        ),
        *(
            "2021-03-01,NaN",
            '2021-03-01,"1,000"',
            "2021-03-01,١",
            "\t2021-03-01,1",
            "2021-03-01 00:00,1",
        ),
        *("0000-01-01,1", "# comment", '"', "Note: " + "à vérifier; " * 500),
    ],
    2: ["DATE,Value"],
    3: ["2021-01-01,9", "1/8/2021,", "nonsense"],
    4: [
        "DATE,Value",
        *(f"{date(2021, 12, 31) - timedelta(days=n)},{n}.5" for n in range(150)),
    ],
    -5: ["DATE,Value", "1582-10-10,1", "9999-12-31,2"],
}


def build_all_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "sales_daily": sales(),
        "article": ARTICLES,
        "mch_hierarchy": CLASSES,
        "site_hierarchy": SITES,
        "banner_profiles": [("Alder", "L130"), ("Birch", "L160")],
        "corp_calendar": calendar(),
        "weekly_series": build_series_reports(),
        "anomaly_windows": ANOMALY_WINDOWS,
        "holiday_events": events(),
        "csv_lines": [
            (key, n + 1, text)
            for key, lines in CSV_FILES.items()
            for n, text in enumerate(lines)
        ],
    }


def calendar() -> list[tuple]:
    """Build the 2017-2022 calendar. A week's Wednesday sets its corporate year; week 2019-06-15 spans two periods."""
    rows = []
    for day in (date(2017, 1, 1) + timedelta(days=n) for n in range(2191)):
        saturday = day + timedelta(days=(5 - day.weekday()) % 7)
        wednesday = saturday - timedelta(days=3)
        week_index = (wednesday.timetuple().tm_yday - 1) // 7
        period = min(13, week_index // 4 + 1) + (
            day in (date(2019, 6, 14), date(2019, 6, 15))
        )
        rows.append(
            (
                day,
                day.year,
                saturday,
                wednesday.year,
                week_index + 1,
                period,
                min(4, week_index // 13 + 1),
            )
        )
    return rows


def sales() -> list[tuple]:
    """Generate regular sales for two stores, plus random rows with edge-case codes, stores, dates and amounts."""
    rng = np.random.default_rng(1)
    days = [
        date(2017, 12, 1) + timedelta(days=n)
        for n in range((AS_OF - date(2017, 12, 1)).days)
    ]
    rows = [
        (
            COMMON_CODES[n % 3],
            site,
            day,
            Decimal(int(5000 + n + rng.integers(900))) / 100,
            days_after(day, 1.1),
        )
        for n, day in enumerate(days)
        for site in ("0001", "0002")
        if not week_end_date(60) < day <= week_end_date(62)
    ]
    sites = [row[0] for row in SITES] + ["1", "9999", None]
    days += [date(2000, 1, 1), date(2038, 1, 19), date(2022, 4, 2)] * 20
    amounts = [None, Decimal(0), Decimal("-3.99"), Decimal("12.49"), Decimal("7.01")]
    codes = EDGE_CASE_CODES + COMMON_CODES * 4
    for _ in range(2500):
        code, site, day, amount = (
            pool[rng.integers(len(pool))] for pool in (codes, sites, days, amounts)
        )
        rows.append(
            (code, site, day, amount, days_after(day, rng.choice([1, 1, 30, 200])))
        )
    cutoff_dates = [date(2022, 1, 1), date(2022, 1, 2), date(2022, 2, 1)]
    rows += [
        ("100", "0001", date(2021, 12, 30), Decimal("1.11"), days_after(day, 0))
        for day in cutoff_dates
    ]
    rows += [
        (
            "999",
            "0001",
            date(2021, 5, 5),
            Decimal("9999999999999999.99"),
            days_after(AS_OF, 0),
        )
    ] * 2
    return rows + rows[:50]


def events() -> list[tuple]:
    """Build holiday event rows, including a duplicate, incorrect dates and event names that no model uses."""
    rows = [
        (name + suffix, day + timedelta(weeks=shift), None)
        for name, days in (("easter", EASTERS), ("thanksgiving", THANKSGIVINGS))
        for suffix, shift in (("", 0), ("lead", 1))
        for day in days
    ]
    invalid_events = [("easter", date(2020, 4, 9)), ("thanksgiving", date(2021, 11, 3))]
    invalid_events += [("Easter", week_end_date(5)), ("christmas", week_end_date(50))]
    return rows + rows[:1] + [(name, day, "stray") for name, day in invalid_events]


def generate_series_values() -> dict[int, np.ndarray]:
    """Generate weekly values keyed by series id. NaN marks a missing week."""
    rng = np.random.default_rng(2)
    pos = np.arange(N_WEEKS)
    season = np.sin(2 * np.pi * pos * 7 / 365.25)

    def add_noise(level, std=20.0):
        return np.round(level + rng.normal(0, std, N_WEEKS), 2)

    return {
        1: add_noise(
            1000
            + pos
            + 150 * season
            + 200 * np.isin([week_end_date(p) for p in pos], EASTERS)
        ),
        2: add_noise(2000 + 100 * season + 12 * np.maximum(pos - 90, 0)),
        3: add_noise(500, 80),
        4: np.round(rng.gamma(3, 4000 + 1500 * season), 2),
        5: np.zeros(N_WEEKS),
        6: np.maximum(add_noise(900 - 5 * pos), 0),
        7: np.where(rng.random(N_WEEKS) < 0.8, 0, add_noise(100)),
        8: add_noise(-300 + 30 * season),
        9: add_noise(700 + 90 * season)[:139],
        10: add_noise(700 + 90 * season)[:140],
        11: add_noise(700 + 90 * season)[:190],
        12: np.where((pos > 40) & (pos < 100), np.nan, add_noise(800 + 200 * season)),
        13: np.where(pos < 70, np.nan, add_noise(800 + 200 * season)),
        14: add_noise(1000 + 150 * season) * np.where(pos > 207, 2, 1),
        15: np.array([42.0]),
        16: np.where(np.isin(pos, [0, 180, 218]), add_noise(50), np.nan),
        17: np.where(pos > 205, 0, add_noise(600 + 100 * season)),
    }


def build_series_reports() -> list[tuple]:
    """Build the series feed with restatements, duplicates, late-arriving rows, misaligned dates and invalid values."""
    rows = make_weekly_series_rows(generate_series_values())
    rows += [
        (18, week_end_date(pos), None, days_after(week_end_date(pos), 2))
        for pos in range(150)
    ]
    restated = [
        (1, 50, 1234.5),
        (1, 51, None),
        (1, 212, 1500.0),
        (2, 52, math.nan),
        (2, 53, -math.inf),
        (3, 218, None),
    ]
    rows += [
        (series_id, week_end_date(pos), y, days_after(AS_OF, 0.25))
        for series_id, pos, y in restated
    ]
    off_grid = [
        (1, 20, 1),
        (1, 20, 1),
        (1, 20, 6),
        (12, 60, 3),
        (19, 4, 2),
        (2, 230, 1),
    ]
    rows += [
        (key, week_end_date(pos) - timedelta(days=offset), 9e9, days_after(AS_OF, 0))
        for key, pos, offset in off_grid
    ]
    return rows + rows[45:55]
