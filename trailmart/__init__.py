"""Clickstream data marts, reports and models on Apache Spark."""

from trailmart.marts import event_mart, funnel_mart, page_mart, session_mart, user_mart
from trailmart.rules import SiteRules
from trailmart.runtime import start_session
from trailmart.sources.events import read_events

__all__ = [
    "SiteRules",
    "event_mart",
    "funnel_mart",
    "page_mart",
    "read_events",
    "session_mart",
    "start_session",
    "user_mart",
]
