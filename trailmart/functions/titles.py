"""Parse breadcrumb page titles such as `home>product>application>2.1Details`."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)

from trailmart.functions.text import (
    ColumnOrName,
    as_column,
    first_capture,
    trim_unicode,
)

# The title's fourth segment encodes the application step as `<step>.<detail><name>`.
STEP_PATTERN = r"^([0-9]+)\."
STEP_DETAIL_PATTERN = r"^[0-9]+\.([0-9]+)"
STEP_NAME_PATTERN = r"^[0-9]+\.[0-9]+([^\n]*)\z"

_PADDED_SEPARATOR = r"\p{IsWhite_Space}*>\p{IsWhite_Space}*"


def event_category(name: ColumnOrName = "event_name") -> Column:
    """Return the part of a `category/action` event name before the first slash."""
    return substring_index(name, "/", 1)


def title_segments(title: ColumnOrName = "page_title") -> Column:
    """Split the title into untrimmed segments, keeping empty ones."""
    return split(title, ">")


def title_hierarchy(title: ColumnOrName = "page_title") -> dict[str, Column]:
    """Return the first one, two, three and all trimmed segments; null where there are too few."""
    normalized = trim_unicode(regexp_replace(title, _PADDED_SEPARATOR, ">"))
    levels = [substring_index(normalized, ">", depth) for depth in (1, 2, 3)] + [
        normalized
    ]
    sublevels = [
        when(parent != normalized, level) for parent, level in pairwise(levels)
    ]
    return {
        f"page_title_{n}depth": level
        for n, level in enumerate([levels[0], *sublevels], start=1)
    }


def funnel_product(title: ColumnOrName = "page_title") -> Column:
    """Return the page's product, which is the trimmed second segment of its title."""
    second_segment = substring_index(substring_index(title, ">", 2), ">", -1)
    return when(as_column(title).contains(">"), trim_unicode(second_segment))


def funnel_step(title: ColumnOrName = "page_title") -> Column:
    """Extract the step number verbatim, or '0' if the title has none."""
    return coalesce(_extract_step_field(title, STEP_PATTERN), lit("0"))


def funnel_step_detail(title: ColumnOrName = "page_title") -> Column:
    """Extract the sub-step number after the dot verbatim, or '0' if the title has none."""
    return coalesce(_extract_step_field(title, STEP_DETAIL_PATTERN), lit("0"))


def funnel_step_name(title: ColumnOrName = "page_title") -> Column:
    """Extract the trimmed single-line step name (may be empty); null if a number is missing."""
    return trim_unicode(_extract_step_field(title, STEP_NAME_PATTERN))


def funnel_steps(title: ColumnOrName = "page_title") -> list[Column]:
    """Return the three step columns, aliased to their mart column names."""
    return [
        funnel_step(title).alias("funnel_step"),
        funnel_step_detail(title).alias("funnel_step_detail"),
        funnel_step_name(title).alias("funnel_step_name"),
    ]


def _extract_step_field(title: ColumnOrName, pattern: str) -> Column:
    # The segment is deliberately not trimmed: a step with leading whitespace counts as unparsed.
    return first_capture(get(title_segments(title), 3), pattern)
