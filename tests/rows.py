"""Factories for synthetic source rows, with valid defaults that tests can override."""

from __future__ import annotations

from decimal import Decimal

from screentally.rules import EXPOSURE, GAMES_CATEGORY, STORE_PRODUCT
from screentally.sources.schemas import SCHEMAS
from tests.support import at

DAY = "2020-01-01"
SNAPSHOT = "2020-01-08"


def member(day: str, open_id: str | None, utype: str | None = "mobile") -> tuple:
    return day, utype, open_id


def movie_order(buyer: str | None, paid_at: str | None, **overrides: object) -> tuple:
    codes = (1, "6", "1028", 0, 0, "1")
    return _apply_overrides(
        "movie_orders", (1, SNAPSHOT, buyer, paid_at and at(paid_at), *codes), overrides
    )


def vip_order(
    payer: str | None, paid_at: str | None, order_no: str | None, **overrides: object
) -> tuple:
    return _apply_overrides(
        "vip_orders", (SNAPSHOT, payer, "", paid_at, order_no, Decimal(10)), overrides
    )


def play(
    mac: str | None, dur: int | None = 60, day: str = DAY, **overrides: object
) -> tuple:
    times = at(f"{day} 20:00"), at(f"{day} 21:00")
    return _apply_overrides("plays", (day, mac, *times, dur, "tencent"), overrides)


def event(
    mac: str | None,
    apk: str,
    time: str = f"{DAY} 20:00",
    kind: str = EXPOSURE,
    **overrides: object,
) -> tuple:
    payload = {"app_name": "Kite", "app_package_name": apk, "page": "home"}
    log_day = time[: len(DAY)].replace("-", "")
    return _apply_overrides(
        "client_log", (log_day, STORE_PRODUCT, kind, mac, at(time), payload), overrides
    )


def app_listing(package: str | None, **overrides: object) -> tuple:
    return _apply_overrides(
        "app_info", (DAY, 1, GAMES_CATEGORY, "any", "Listed", package), overrides
    )


def _apply_overrides(
    table: str, defaults: tuple, overrides: dict[str, object]
) -> tuple:
    return tuple(
        (dict(zip(SCHEMAS[table], defaults, strict=True)) | overrides).values()
    )
