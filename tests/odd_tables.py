"""Generate small source tables with a high proportion of edge cases.

All rows are synthetic. IDs are sampled from small pools in several formats, and dates, times and
amounts cluster around the boundaries the jobs check, so random sampling hits the edge cases.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from screentally.functions.days import DayRange, compact_day
from screentally.rules import GAMES_CATEGORY, PLACEHOLDER_MAC
from screentally.sources.schemas import SCHEMAS

MACS = [f"A1B2C3D4E5{n:02X}" for n in range(14)] + [PLACEHOLDER_MAC] * 3
ACCOUNTS = [f"ACCOUNT{n:02d}" for n in range(24)] + [
    "STRASSE",
    "straße",
    "Ｚ",
    "😀",
    MACS[0],
]
PACKAGES = [f"EXAMPLE.APP{n:02d}" for n in range(16)]
TITLES = ["Kite", "跳棋", 'Café "Plus"', "🎮", "", "x" * 350]
CATEGORIES = [GAMES_CATEGORY] * 4 + ["教育", "Tools", ""]
REPORT_TABLES = (
    "app_download_days",
    "app_user_days",
    "app_retention_days",
    "app_revenue_days",
)

RECENT_DAYS = [
    *(
        "2019-10-17",
        "2019-10-31",
        "2019-11-01",
        "2019-11-03",
        "2019-11-15",
        "2019-11-30",
    ),
    *(
        "2019-12-01",
        "2019-12-12",
        "2019-12-18",
        "2019-12-19",
        "2019-12-26",
        "2019-12-31",
    ),
    *(
        "2020-01-01",
        "2020-01-01",
        "2020-01-02",
        "2020-01-08",
        "2020-01-12",
        "2020-01-16",
    ),
]
EARLY_DAYS = [
    "2018-12-31",
    "2019-03-10",
    "2019-03-19",
    "2019-03-20",
    "2019-09-30",
    "2019-10-01",
]
CLOCK_OFFSETS = [0, 0, 60, 1799, 1800, 1801, 1860, 3600, 3660, 7200, 9000, 84600, 86399]
DURATIONS = [
    -5,
    0,
    59,
    60,
    60,
    60,
    61,
    1800,
    1800,
    3600,
    3600,
    86400,
    86401,
    2_000_000_000,
]


class EdgeCaseTableGenerator:
    """Generates reproducible rows for every source table from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        """Return the generated rows, keyed by table name."""
        return {
            "plays": self._rows(self._play, 2500),
            "device_accounts": self._rows(self._sign_in, 450) + self._chain(9),
            "cohort_days": self._rows(self._membership, 700),
            "movie_orders": self._film_snapshots(300),
            "vip_orders": self._subscription_snapshots(260),
            "client_log": self._rows(self._event, 6000),
            "app_info": self._catalogue(26),
            **{table: self._report(table) for table in REPORT_TABLES},
        }

    def _pick(self, values: Sequence, null: float = 0.04) -> object:
        return None if self.random.random() < null else self.random.choice(values)

    def _id(self, pool: Sequence[str]) -> str | None:
        base_id = self.random.choice(pool)
        variants = [
            base_id.lower(),
            base_id.lower(),
            f" {base_id}",
            f"{base_id[:2]}:{base_id[2:]}",
            "",
            " ",
        ]
        return self._pick([base_id] * 14 + variants)

    def _clock(self, day: str) -> datetime | None:
        midnight = datetime.fromisoformat(day)
        outlier_dates = [
            datetime(1970, 1, 1),
            datetime(1969, 12, 31),
            datetime(2019, 3, 10),
        ]
        nearby_dates = [midnight + timedelta(days=shift) for shift in (-2, -1, -1, 1)]
        base = self._pick([midnight] * 24 + nearby_dates + outlier_dates)
        offset = timedelta(
            seconds=self.random.choice(CLOCK_OFFSETS),
            microseconds=self.random.choice([0] * 8 + [1, 999_999]),
        )
        return base and base + offset

    def _rows(self, make_row: Callable[[], tuple], count: int) -> list[tuple]:
        return self._with_repeats([make_row() for _ in range(count)])

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def _play(self) -> tuple:
        day = self.random.choice(RECENT_DAYS)
        start = self._clock(day)
        stop = start and self._pick(
            [start + timedelta(seconds=s) for s in (-1, 0, 60, 60, 60)]
        )
        partner = self._pick(["tencent"] * 6 + ["TENCENT", "other", "other", ""])
        return day, self._id(MACS), start, stop, self._pick(DURATIONS), partner

    def _sign_in(self) -> tuple:
        return self.random.choice(RECENT_DAYS), self._id(MACS), self._id(ACCOUNTS)

    def _chain(self, length: int) -> list[tuple]:
        """Generate sign-ins for a chain of linked accounts, an isolated pair and a singleton."""
        accounts = [ACCOUNTS[0], *(f"COUSIN{n}" for n in range(length))]
        edges = [
            (f"HOME{n}", accounts[n + offset])
            for n in range(length)
            for offset in (0, 1)
        ]
        edges += [("ISLAND", "STRANGER1"), ("island", "stranger2"), ("HUT", "HERMIT")]
        return [("2019-11-01", mac, account) for mac, account in edges]

    def _membership(self) -> tuple:
        account = self._id(ACCOUNTS)
        days = sorted(EARLY_DAYS + RECENT_DAYS)
        first_day_index = sum(map(ord, (account or "").upper())) % (len(days) - 4)
        utype = self._pick(["mobile", "trial", "Trial", ""], null=0.2)
        return self.random.choice(days[first_day_index:]), utype, account

    def _film_snapshots(self, count: int) -> list[tuple]:
        def make_record() -> tuple:
            return (
                self._id(ACCOUNTS),
                self._clock(self.random.choice(EARLY_DAYS + RECENT_DAYS[:11])),
                self._pick([1, 2, 3] * 4 + [5]),
                self._pick(["6"] * 12 + ["06"]),
                self._pick(["1028"] * 12 + ["1029"]),
                self._pick([0] * 12 + [1]),
                self._pick([0] * 12 + [1]),
                self._pick(
                    ["1", "p-movie", ""] * 6 + ["5", "7", "P-Movie", "P-Movie-Ticket"]
                ),
            )

        snapshot_days = ["2019-12-15", "2019-12-22", "2020-01-05", "2020-01-12"]
        return [
            (n, day, *record)
            for n, day, record in self._snapshots(make_record, count, snapshot_days)
        ]

    def _subscription_snapshots(self, count: int) -> list[tuple]:
        def make_record() -> tuple:
            account = self._id(ACCOUNTS + [""] * 6)
            days = sorted([*EARLY_DAYS, *RECENT_DAYS, "2020-02-29"])
            day = self.random.choice(
                days[sum(map(ord, (account or "").upper())) % 16 :]
            )
            malformed = [
                "",
                "null",
                "0000-00-00 00:00:00",
                "2019-02-29 10:00:00",
                f" {day}",
            ]
            paid_at = self._pick(
                [f"{day} 20:15:00"] * 24 + [day, f"{day}T25:61"] + malformed
            )
            price = self._pick(
                [Decimal(p) for p in ("-1", "0", "0.01", "9.90", "25", "1998.50")]
            )
            order_no = self._pick([f"V{n}" for n in range(120)] + ["", "v1"])
            return account, self._id(["oWalletA", "oWalletB"]), paid_at, order_no, price

        snapshot_days = ["2020-01-01", "2020-01-08", "2020-01-12"]
        return [
            (day, *record)
            for _, day, record in self._snapshots(make_record, count, snapshot_days)
        ]

    def _catalogue(self, count: int) -> list[tuple]:
        def make_record() -> tuple:
            return (
                self._pick(CATEGORIES),
                "any",
                self._pick(TITLES),
                self._id(PACKAGES[:-1]),
            )

        snapshot_days = ["2019-12-01", "2019-12-19", "2020-01-01", "2020-01-08"]
        return [
            (day, n, *record)
            for n, day, record in self._snapshots(make_record, count, snapshot_days)
        ]

    def _snapshots(
        self, make_record: Callable[[], tuple], count: int, days: list[str]
    ) -> list[tuple]:
        """Generate ``(record_id, day, record)`` snapshot rows with random updates and omissions."""
        rows = []
        for record_id in range(count):
            record = make_record()
            for day in days:
                if self.random.random() < 0.2:
                    index = self.random.randrange(len(record))
                    record = (
                        *record[:index],
                        make_record()[index],
                        *record[index + 1 :],
                    )
                if self.random.random() < 0.85:
                    rows.append((record_id, day, record))
        return self._with_repeats(rows)

    def _event(self) -> tuple:
        day = self.random.choice(RECENT_DAYS[9:])
        payload = {
            "app_name": self._pick(TITLES),
            "app_package_name": self._id(PACKAGES + PACKAGES[:2] * 8),
            "page": (page := self._pick(["home", "search", "Search", ""], null=0.2)),
            "keyword": page and f" {page}",
        }
        sampled_payload = {
            key: value for key, value in payload.items() if self.random.random() < 0.95
        }
        event_types = (
            ["detail_exposure"] * 3
            + ["download", "install", "app_start"] * 2
            + ["search"]
        )
        return (
            compact_day(day),
            self._pick(["CC_AppStore"] * 12 + ["HomeScreen", "cc_appstore"]),
            self._pick(event_types),
            self._id(MACS),
            self._clock(day),
            self._pick([sampled_payload]),
        )

    def _report(self, table: str) -> list[tuple]:
        by_name = {
            "app_id": range(30),
            "app_code": range(30),
            "appname": PACKAGES + [package.lower() for package in PACKAGES],
            "app_type_code": [*CATEGORIES, f"{GAMES_CATEGORY} "],
        }
        by_type = {
            "string": TITLES,
            "bigint": range(50),
            "double": [0.0, 0.125, 0.3],
            "decimal(18,2)": [Decimal("0.10"), Decimal("1234.56")],
        }
        columns = list(SCHEMAS[table].items())[1:]
        days = [
            *DayRange("2019-12-31", "2020-01-02").each(),
            "2020-01-01",
            "2020-01-01 ",
        ]

        def make_row() -> tuple:
            values = (
                self._pick(by_name.get(name, by_type[dtype]), 0.1)
                for name, dtype in columns
            )
            return self._pick(days), *values

        return self._rows(make_row, 120)
