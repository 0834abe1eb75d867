"""Configuration and defaults for cleaning, enrichment and collection."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

WeekRule = Literal["sun_sat", "iso"]

# The accepted complaint categories, in code point order.
DEFAULT_TAGS = (
    "PM2.5",
    "การเดินทาง",
    "กีดขวาง",
    "คนจรจัด",
    "คลอง",
    "ความปลอดภัย",
    "ความสะอาด",
    "จราจร",
    "ต้นไม้",
    "ถนน",
    "ทางเท้า",
    "ท่อระบายน้ำ",
    "น้ำท่วม",
    "ป้าย",
    "ป้ายจราจร",
    "สะพาน",
    "สัตว์จรจัด",
    "สายไฟ",
    "ห้องน้ำ",
    "เสียงรบกวน",
    "แสงสว่าง",
)


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for raw tickets, applied in addition to the tag allowlist.

    Attributes:
        cutoff: Tickets must be dated strictly after this date.
        min_values: Minimum number of non-null values per row, excluding the photo columns.
        link_prefix: Prefix that identifies a URL shifted into a required column from another field.
    """

    cutoff: date = date(2022, 9, 1)
    min_values: int = 5
    link_prefix: str = "https:"


@dataclass(frozen=True)
class EnrichmentOptions:
    """Options for joining tickets with holiday, rainfall and PM2.5 data.

    Attributes:
        lookback_days: Rainfall is averaged from this many days before the ticket date through the
            ticket date inclusive, so 7 gives an eight-day window.
        week: Week definition used to compute the holiday flag.
        merge_duplicates: Whether to deduplicate tickets that are identical in every column.
        require_air: Whether to drop tickets with no PM2.5 row for their cell and date.
        fill: Fill value for missing measurements; ``None`` leaves them null.
    """

    lookback_days: int = 7
    week: WeekRule = "sun_sat"
    merge_duplicates: bool = True
    require_air: bool = True
    fill: float | None = 0.0

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )


DEFAULT_RULES = CleaningRules()
DEFAULT_ENRICHMENT = EnrichmentOptions()
KEEP_ALL_TICKETS_OPTIONS = EnrichmentOptions(
    merge_duplicates=False, require_air=False, fill=None
)
COLLECTION_PERIOD = Period(date(2022, 9, 2), date(2025, 1, 16))
CALENDAR_PLACES = ("bangkok",)
CALENDAR_YEARS = (2021, 2025)
