"""Similarity thresholds in exact integer arithmetic."""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column

Numbers = Column | np.ndarray


def exact_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that boundary cases are compared in integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def is_similar(
    intersection_size: Numbers, size_sum: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether the Jaccard similarity of two sets is at least ``threshold``, where ``size_sum`` is |A| + |B|."""
    return (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )
