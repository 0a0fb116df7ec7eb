"""Text normalisation for labels, names and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Exactly '' becomes NULL; padded blanks such as '  ' are kept."""
    return F.when(c != "", c)


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing space characters only; tabs and newlines stay."""
    return F.trim(c)


def normalise_email(c: Column) -> Column:
    """Trimmed and lower-cased; the address is not validated."""
    return F.lower(F.trim(c))


def title_label(c: Column) -> Column:
    """Trim spaces, then lower-case every letter except the first and those after a space.

    'SAO PAULO' gives 'Sao Paulo', 'new-york' gives 'New-york' and '4K' gives '4k':
    words split on spaces only, and acronyms are flattened.
    """
    return F.initcap(F.trim(c))
