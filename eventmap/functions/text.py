"""Word tokens with single-space split rules.

A line is lower-cased with the locale-independent Unicode mapping, trailing
U+0020 spaces are removed and the rest is split at every single space.  So
``'a  b'`` gives ``a, '', b``; ``' a'`` gives ``'', a``; ``'a  '`` gives ``a``;
an empty line gives one empty token and a line of spaces gives none.  Tabs,
carriage returns and punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column | str) -> Column:
    """Array of tokens of a line (NULL for a NULL line)."""
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(F.lower(t))
    return (F.when(t.isNull(), F.lit(None))
            .when((trimmed == F.lit("")) & (t != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
