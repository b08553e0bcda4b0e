"""Time-range predicates that prune a scan to the periods affected by a batch."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

_MAX_SLOT_RANGES = 64


def is_near_slots(
    start_col: str, end_col: str, slots: Iterable[int], length: int
) -> Column:
    """Return a predicate matching intervals that come within one slot ``length`` of ``slots``.

    Intervals run from ``start_col`` to ``end_col``, and slot ``n`` begins at ``n * length``. If the
    slots need more than ``_MAX_SLOT_RANGES`` ranges, the smallest gaps between them also match.
    """
    sorted_slots = sorted(slots)
    gaps = [(right - left, left, right) for left, right in pairwise(sorted_slots)]
    largest_gaps = sorted(
        sorted(gaps)[-(_MAX_SLOT_RANGES - 1) :], key=lambda gap: gap[1]
    )
    inner_bounds = [
        slot for width, *bounds in largest_gaps if width > 3 for slot in bounds
    ]
    bounds = [*sorted_slots[:1], *inner_bounds, *sorted_slots[-1:]]
    range_predicates = (
        (col(end_col) >= (first - 1) * length) & (col(start_col) < (last + 2) * length)
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, range_predicates, lit(False))
