"""Flat reporting tables built from nested events."""

from trailmart.marts.event import event_mart
from trailmart.marts.funnel import funnel_mart
from trailmart.marts.page import page_mart
from trailmart.marts.session import session_mart
from trailmart.marts.user import user_mart

__all__ = ["event_mart", "funnel_mart", "page_mart", "session_mart", "user_mart"]
