"""Site-specific rules for classifying events by event name and page title."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit

from trailmart.functions.text import like

# Events that the tracker collects automatically; excluded from the event mart by default.
AUTOMATIC_EVENTS = (
    "session_start",
    "first_visit",
    "user_engagement",
    "scroll",
    "click",
    "file_download",
)

# Title pattern for insurance application pages (Korean for "application in progress").
APPLICATION_PAGE_PATTERN = "%청약진행%"

REQUIRED_PATTERNS = (
    "calc_event",
    "purchase_page",
    "detail_button_event",
    "detail_page",
    "counsel_event",
)

COUNTER_COLUMNS = (
    "event_cnt",
    "pageview_cnt",
    "calc_cnt",
    "purchase_cnt",
    "detail_btn_click_cnt",
    "detail_view_cnt",
    "counsel_cnt",
)


def is_page_view() -> Column:
    return col("event_name") == "page_view"


@dataclass(frozen=True)
class SiteRules:
    """Case-sensitive LIKE patterns that identify a site's conversion events.

    The predicates apply to any DataFrame with `event_name` and `page_title` columns.

    Attributes:
        calc_event: event name pattern for premium quotes.
        purchase_page: title pattern for the sign-up confirmation page.
        detail_button_event: event name pattern for button clicks.
        detail_page: title pattern for product detail pages.
        counsel_event: event name pattern for consultation requests.
        funnel_page: title pattern for application pages.
        excluded_events: exact event names to exclude from the event mart.
        strict_keys: fail a mart build that looks up a duplicate key in `event_params` or
            `user_properties`, instead of using the key's first entry.
    """

    calc_event: str
    purchase_page: str
    detail_button_event: str
    detail_page: str
    counsel_event: str
    funnel_page: str = APPLICATION_PAGE_PATTERN
    excluded_events: tuple[str, ...] = AUTOMATIC_EVENTS
    strict_keys: bool = False

    def __post_init__(self) -> None:
        for name in (*REQUIRED_PATTERNS, "funnel_page"):
            pattern = getattr(self, name)
            if not isinstance(pattern, str) or not pattern:
                raise ValueError(
                    f"{name} must be a non-empty LIKE pattern, got {pattern!r}"
                )
        if isinstance(self.excluded_events, str):
            raise ValueError("excluded_events must be a list of names, not one string")
        object.__setattr__(self, "excluded_events", tuple(self.excluded_events))

    def is_reported(self) -> Column:
        """Return a predicate for events whose name is non-null and not in `excluded_events`."""
        event_name = col("event_name")
        return event_name.isNotNull() & ~event_name.isin(list(self.excluded_events))

    def is_quote(self) -> Column:
        return like("event_name", self.calc_event)

    def is_counsel_request(self) -> Column:
        return like("event_name", self.counsel_event)

    def on_detail_page(self) -> Column:
        return like("page_title", self.detail_page)

    def on_application_page(self) -> Column:
        return like("page_title", self.funnel_page)

    def is_detail_view(self) -> Column:
        return is_page_view() & self.on_detail_page()

    def is_detail_click(self) -> Column:
        return like("event_name", self.detail_button_event) & self.on_detail_page()

    def is_application_view(self) -> Column:
        return is_page_view() & self.on_application_page()

    def is_signup(self) -> Column:
        return is_page_view() & like("page_title", self.purchase_page)

    def counted(self, counter: str) -> Column:
        """Return the predicate for events that count towards `counter`, one of COUNTER_COLUMNS."""
        predicates = {
            "event_cnt": lambda: lit(True),
            "pageview_cnt": is_page_view,
            "calc_cnt": self.is_quote,
            "purchase_cnt": self.is_signup,
            "detail_btn_click_cnt": self.is_detail_click,
            "detail_view_cnt": self.is_detail_view,
            "counsel_cnt": self.is_counsel_request,
        }
        return predicates[counter]()

    def counters(self, *names: str) -> list[Column]:
        """Return count aggregates for the given COUNTER_COLUMNS, each aliased to its name."""
        return [count_if(self.counted(name)).alias(name) for name in names]
