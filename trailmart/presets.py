"""Default arguments for the named queries, based on an online insurance shop in autumn 2025."""

from datetime import date, datetime, timezone

from trailmart.rules import SiteRules

SHOP_RULES = SiteRules(
    calc_event="calc/%",
    purchase_page="%가입완료%",
    detail_button_event="detail/button%",
    detail_page="%상세%",
    counsel_event="counsel/%",
)

FIRST_DAY = "20250901"
LAST_DAY = "20251026"
SALE_DAY = "20251025"
ARCHIVE_FIRST_DAY = "20250827"
ARCHIVE_LAST_DAY = "20250831"
ARCHIVE_WEEK = ("20250825", ARCHIVE_LAST_DAY)
ARCHIVE_SHARD_DAY = "20250826"

ARCHIVE_BUILD_DATE = date(2025, 9, 1)
BUILD_DATE = date(2025, 10, 27)
REFRESH_DATE = date(2025, 11, 3)

COMPARISON_CUTOFF = datetime(2025, 10, 13, tzinfo=timezone.utc)
FOLLOW_UP_CUTOFF = datetime(2025, 10, 26, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2025, 10, 13, tzinfo=timezone.utc)
