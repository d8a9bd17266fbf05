"""Set operations on array columns of product codes."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LINEAR_SCAN_ELEMENTS = 5


def contains_all(items: Column, subset: Column) -> Column:
    """Return whether ``items`` contains every element of ``subset``.

    Small subsets, the common case, use linear scans; only larger ones need the more expensive
    set difference.
    """
    size = F.size(subset)
    # Most callers have already matched the first element, so check it last.
    scan_order = (*range(1, _MAX_LINEAR_SCAN_ELEMENTS), 0)
    element_checks = (
        (size <= i) | F.array_contains(items, F.get(subset, i)) for i in scan_order
    )
    fallback_check = (size <= _MAX_LINEAR_SCAN_ELEMENTS) | (
        F.size(F.array_except(subset, items)) == 0
    )
    return reduce(operator.and_, element_checks) & fallback_check


def proper_subsets(items: Column) -> Column:
    """Return all non-empty proper subsets of ``items``, preserving element order.

    ``items`` must be small and have at least two elements.
    """
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(items)).cast("int") - 2)
    return F.transform(
        masks, lambda mask: F.filter(items, lambda _, i: F.bit_get(mask, i) == 1)
    )
