"""Text helpers whose built-in counterparts behave differently on dirty input."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, get, lit, nullif, regexp_extract_all, when

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_BACKSLASH = re.compile(r"\\([%_\\])?")


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def trim_unicode(text: ColumnOrName) -> Column:
    """Strip all kinds of white space from both ends; `trim` strips only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def first_capture(text: ColumnOrName, pattern: str) -> Column:
    """Group 1 of the first match. Unlike `regexp_extract`, a miss gives null and not ''."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def like(text: ColumnOrName, pattern: str) -> Column:
    """LIKE in which a backslash that escapes nothing stands for itself instead of failing."""
    escaped = _BACKSLASH.sub(lambda found: found[0] if found[1] else r"\\", pattern)
    return as_column(text).like(escaped)


def yes_no_flag(condition: Column) -> Column:
    """The marts' flag format: 'Y' if the condition holds, 'N' if it is false or null."""
    return when(condition, "Y").otherwise("N")
