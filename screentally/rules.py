"""Business rules that define qualifying records, as values that callers can override."""

from __future__ import annotations

from dataclasses import dataclass

from screentally.functions.days import DayRange

# Codes used by the client log and the app catalogue.
STORE_PRODUCT = "CC_AppStore"
EXPOSURE = "detail_exposure"
DOWNLOAD = "download"
INSTALL = "install"
APP_START = "app_start"
SEARCH = "search"
GAMES_CATEGORY = "游戏"

# The MAC address reported by all devices with faulty firmware.
PLACEHOLDER_MAC = "020000000000"


@dataclass(frozen=True)
class PaymentRule:
    """Criteria for a movie order to qualify as a payment.

    ``snapshot`` selects the order system snapshot and ``paid`` the payment date range. The other
    fields are order system codes: the channel and selling app to include, and the order type and
    products to exclude.
    """

    snapshot: str
    paid: DayRange
    excluded_order_type: int = 5
    source_sign: str = "6"
    appcode: str = "1028"
    excluded_products: tuple[str, ...] = ("5", "7", "P-Movie", "P-Movie-Ticket")


@dataclass(frozen=True)
class PlayRule:
    """Criteria for a playback record to qualify as a play: its partner and duration range.

    The default range is one minute to one day. A ``partner`` of ``None`` matches all partners.
    """

    partner: str | None = "tencent"
    min_seconds: int = 60
    max_seconds: int = 86400


MAIN_PARTNER = PlayRule()
ANY_PARTNER = PlayRule(partner=None)
