"""Text expressions: empty-text rule and campaign file-name parsing.

Input file names of campaign mailings look like ``JC<number>_<cycle>.shp``.
The report parses them with fixed-position substring rules; the odd cases
(no ``_``, ``_`` right after the prefix, an upper-case suffix) follow from
those rules rather than from any attempt to repair the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that marks a campaign mailing file; compared case-sensitively.
CAMPAIGN_FILE_SUFFIX = ".shp"
# The campaign number starts at this 1-based character, after a two-letter prefix.
CAMPAIGN_NUMBER_START = 3
# Number of characters of the cycle that follow the first separator.
CYCLE_LENGTH = 3
SEPARATOR = "_"


def empty_to_null(c: Column) -> Column:
    """Empty text becomes NULL; every other value, blanks included, stays."""
    return F.nullif(c, F.lit(""))


def slice_or_null(s: Column, pos: Column, length: Column) -> Column:
    """1-based substring that is NULL when it would be empty.

    A length below one, or a start past the end, yields NULL rather than
    ``''`` -- the classic database ``SUBSTR`` behaviour the report relies on.
    """
    return F.nullif(F.substr(s, pos, length), F.lit(""))


def is_campaign_file(name: Column, suffix: str = CAMPAIGN_FILE_SUFFIX) -> Column:
    """True when the file name ends with the campaign suffix (case-sensitive)."""
    return name.endswith(suffix)


def separator_position(name: Column) -> Column:
    """1-based position of the first separator, 0 when there is none."""
    return F.instr(name, SEPARATOR)


def campaign_number(name: Column, suffix: str = CAMPAIGN_FILE_SUFFIX) -> Column:
    """Campaign number: from character 3 up to before the first ``_``.

    NULL for files that are not campaign files, and when the name has no
    ``_`` or the ``_`` leaves no characters for the number.
    """
    start = F.lit(CAMPAIGN_NUMBER_START)
    number = slice_or_null(name, start, separator_position(name) - start)
    return F.when(is_campaign_file(name, suffix), number)


def campaign_cycle(name: Column, suffix: str = CAMPAIGN_FILE_SUFFIX) -> Column:
    """Cycle: the three characters after the first ``_``.

    Without a ``_`` the position rule starts at character 1, so the first
    three characters of the name are taken.  NULL for non-campaign files.
    """
    cycle = slice_or_null(name, separator_position(name) + 1, F.lit(CYCLE_LENGTH))
    return F.when(is_campaign_file(name, suffix), cycle)


def concat_text(*parts: Column) -> Column:
    """Concatenation in which NULL parts count as empty text."""
    return F.concat_ws("", *parts)
