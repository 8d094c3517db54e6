"""Text helpers: whitespace stripping and column-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the load rule's strip: the Unicode White_Space set plus
# the four ASCII information separators (U+001C..U+001F), i.e. exactly what
# Python's str.strip() treats as whitespace.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; '' stays '' and null stays null.

    Uses Spark's character-set trim, which runs in generated code without a
    regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Normalise a column header: strip, lower-case, runs of non [a-z0-9] to '_', strip outer '_'.

    camelCase is not split: 'orderId' becomes 'orderid'.
    """
    return _NON_ALNUM.sub("_", name.strip().lower()).strip("_")
