"""Field similarity scores and the ordered weighted average that combines them.

Scores are kept in integer tenths inside the plan so that sums are exact; only the final combined score
is divided into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score in tenths for an edit distance of 0, 1, 2 and 3; larger distances and NULLs score 0.
EDIT_DISTANCE_TENTHS = (10, 9, 4, 1)

# The ordered weighted average of n = 6 scores gives the i-th best the weight (i/n)**n - ((i-1)/n)**n, so the
# worst field carries two thirds of the weight. Sums are kept as integers over 6**6 = 46656.
OWA_FIELDS = 6
OWA_DENOMINATOR = 10 * OWA_FIELDS ** OWA_FIELDS  # tenths times 46656 = 466560

# A pair matches when its combined score is strictly above this threshold.
MATCH_THRESHOLD = 0.015


def phonetic_tenths(a: str | Column, b: str | Column) -> Column:
    """10 when both texts have the same Soundex code, else 0; NULL on either side scores 0.

    A text that does not start with an ASCII letter is its own code.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(F.soundex(a) == F.soundex(b), F.lit(10)).otherwise(F.lit(0))


def edit_tenths(a: str | Column, b: str | Column) -> Column:
    """Score of the edit distance between the lower-cased texts, in tenths.

    The distance is counted in characters and bounded at 3: Spark's bounded levenshtein returns -1
    above the bound. The score is looked up by position in a literal table so that the distance is
    referenced, and computed, once.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    # a NULL side counts as beyond the bound (-1); the index is never NULL, because element_at's
    # generated code reads a NULL index as -1, the last element
    d = F.coalesce(F.levenshtein(F.lower(a), F.lower(b), len(EDIT_DISTANCE_TENTHS) - 1), F.lit(-1))
    # position 1 holds the score beyond the bound, positions 2.. the scores of distances 0..3
    table = F.array(*[F.lit(t) for t in (0, *EDIT_DISTANCE_TENTHS)])
    return F.element_at(table, d + F.lit(2))


def owa_sum_by_levels(tenths: list[Column], levels: tuple[int, ...]) -> Column:
    """Weighted sum of the scores from best to worst, as an exact integer, for scores in ``levels`` (and 0).

    No sort is needed: with weights i**n - (i-1)**n the best c scores together weigh c**n, so the sum equals that over
    the ascending positive levels v_j of (v_j - v_(j-1)) * c_j**n, where c_j counts the scores of at least
    v_j. Every score is referenced once per level; inside one projection Spark computes it once, and the
    expression stays in generated code.
    """
    n = len(tenths)
    total, previous = F.lit(0).cast("long"), 0
    for level in sorted(set(levels) - {0}):
        count = sum((F.when(t >= F.lit(level), F.lit(1)).otherwise(F.lit(0)) for t in tenths), F.lit(0))
        total = total + F.lit(level - previous) * F.pow(count, F.lit(n)).cast("long")
        previous = level
    return total


# Every score a field can take, in tenths: edit-distance scores and the phonetic score's 10.
SCORE_LEVELS = tuple(sorted(set(EDIT_DISTANCE_TENTHS) | {10}))
