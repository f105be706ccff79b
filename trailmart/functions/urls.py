"""Extract URL components with string functions, since tracked URLs are often too invalid to parse."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    translate,
    trim,
    try_url_decode,
    when,
)

from trailmart.functions.text import (
    ColumnOrName,
    as_column,
    first_capture,
    null_if_empty,
)

_PATH_PATTERN = r"^(?:https?://[^/]+)?(/[^?#]*)"
_HOME_PAGE_PATTERN = r"^(?:/|https?://[^/]+/?)\z"


def strip_url_query(url: ColumnOrName = "page_location") -> Column:
    """Remove the query string and fragment, keeping scheme and host; null if nothing is left."""
    return null_if_empty(substring_index(substring_index(url, "?", 1), "#", 1))


def has_path(url: ColumnOrName = "page_location") -> Column:
    """Return whether `strip_url_query` would be non-null, checking only the first character."""
    return ~substring(url, 1, 1).isin("", "?", "#")


def clean_url_path(page_path: ColumnOrName = "page_path") -> Column:
    """Return the path of an HTTP(S) or root-relative URL; '/' for anything else, including null."""
    return coalesce(first_capture(page_path, _PATH_PATTERN), lit("/"))


def url_segments(clean_path: ColumnOrName) -> Column:
    """Split the path into its non-empty segments."""
    return array_remove(split(clean_path, "/"), "")


def url_folder(segments: ColumnOrName, depth: Column | int) -> Column:
    """Join the first `depth` segments into a path; '/' at depth 0."""
    return concat(lit("/"), array_join(F.slice(segments, 1, depth), "/"))


def url_hierarchy(clean_path: ColumnOrName) -> dict[str, Column]:
    """Return the path prefixes at depths 1 to 3, then the full path; null with too few segments."""
    segments = url_segments(clean_path)
    segment_count = array_size(segments)
    levels = [url_folder(segments, depth) for depth in (1, 2, 3)] + [
        as_column(clean_path)
    ]
    return {
        f"page_loc_{depth}depth": when(segment_count >= depth, level)
        for depth, level in enumerate(levels, start=1)
    }


def url_host(url: ColumnOrName) -> Column:
    """Extract the host after the first `://`, lowercasing only ASCII letters; null if empty."""
    host = null_if_empty(regexp_extract(url, r"://([^/:?#]*)", 1))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the undecoded value of the first query parameter called `name`; null if absent."""
    query = first_capture(url, r"^[^?#]*\?([^#]*)")
    return first_capture(query, rf"(?:^|&)\Q{name}\E=([^&]*)")


def search_term(url: ColumnOrName, parameter: str) -> Column:
    """URL-decode a query parameter and normalize its whitespace; null if it is blank."""
    raw = url_parameter(url, parameter)
    decoded = coalesce(try_url_decode(raw), raw)
    return null_if_empty(trim(regexp_replace(decoded, r"\p{IsWhite_Space}+", " ")))


def is_home_page(page_path: ColumnOrName = "page_path") -> Column:
    return as_column(page_path).rlike(_HOME_PAGE_PATTERN)


def page_template(page_path: ColumnOrName = "page_path") -> Column:
    """Mask ids in the path by replacing each segment that contains a digit with `*`."""
    return regexp_replace(page_path, r"(?<!/)/[^/0-9]*[0-9][^/]*", "/*")
