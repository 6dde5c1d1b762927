"""Status classes, decline flags, labels and rate arithmetic of the report.

Status codes of a send: ``3`` delivered, ``-9`` bounced, any other negative
code scrubbed.  NULL, ``0`` and positive codes other than ``3`` belong to no
class, so the classes do not add up to the number of sends.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailroll.schemas import RATE

# Status codes of the delivery channel.
DELIVERED_STATUS = 3
BOUNCED_STATUS = -9
# Flag value that records a declined preference topic.
DECLINE_FLAG = "N"
# Line-of-business codes and their report labels; other codes give NULL.
LOB_LABELS: tuple[tuple[str, str], ...] = (
    ("C", "CONSUMER"),
    ("B", "BUSINESS"),
    ("BC", "BOTH"),
)


def is_attempt(status: Column) -> Column:
    return status.isin(DELIVERED_STATUS, BOUNCED_STATUS)


def is_delivered(status: Column) -> Column:
    return status == DELIVERED_STATUS


def is_bounced(status: Column) -> Column:
    return status == BOUNCED_STATUS


def is_scrubbed(status: Column) -> Column:
    return (status < 0) & (status != BOUNCED_STATUS)


def is_declined(flag: Column) -> Column:
    """Exactly ``'N'``; ``'n'``, ``' N'`` and NULL are not declines."""
    return flag == DECLINE_FLAG


def flag_as_count(flag: Column) -> Column:
    """1 for a decline, 0 for anything else including NULL."""
    return F.when(is_declined(flag), 1).otherwise(0)


def lob_label(code: Column) -> Column:
    """Line-of-business label; unknown codes and NULL give NULL."""
    label = None
    for k, v in LOB_LABELS:
        label = F.when(code == k, v) if label is None else label.when(code == k, v)
    return label


def weighted_count(cond: Column, weight: Column) -> Column:
    """Sum of ``weight`` over rows where ``cond`` holds; never NULL."""
    return F.sum(F.when(cond, weight).otherwise(F.lit(0)))


# Whole-number decimal wide enough for any count times 200 * scale.
_WHOLE = "decimal(20,0)"


def rate(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """``round(scale * numerator / denominator, 2)`` with ties away from zero.

    Exact for non-negative counts: the result in hundredths is
    ``floor((200 * scale * n + d) / (2 * d))``, computed on whole decimals
    with the remainder taken off first, so no intermediate rounding can move
    a tie.  NULL when the denominator is zero or NULL.
    """
    n = numerator.cast(_WHOLE)
    d = F.nullif(denominator.cast(_WHOLE), F.lit(0).cast(_WHOLE))
    top = n * F.lit(200 * scale) + d
    bottom = d * F.lit(2)
    hundredths = ((top - F.pmod(top, bottom)) / bottom).cast(_WHOLE)
    return (hundredths * F.lit(Decimal("0.01"))).cast(RATE)


def plain_rate(numerator: Column, denominator: Column) -> Column:
    """A fraction rounded to two places, without any multiplier."""
    return rate(numerator, denominator, scale=1)
