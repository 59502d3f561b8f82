"""Column builders for labels derived from the toxicity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_TOXIC, TOXIC, SUPER_TOXIC = "not toxic", "toxic", "super toxic"
# Fixed class order for the severity bands: sorted by code point.
SEVERITY_CLASSES = [NOT_TOXIC, SUPER_TOXIC, TOXIC]


def binary_label(score: Column | str = "target", threshold: float = 0.5,
                 inclusive: bool = False) -> Column:
    """1 when the score is above the threshold (or at it, if inclusive), else 0.

    A null score gives 0: an unrated comment is not counted as toxic.
    """
    s = F.col(score) if isinstance(score, str) else score
    above = s >= F.lit(threshold) if inclusive else s > F.lit(threshold)
    return F.when(above, F.lit(1)).otherwise(F.lit(0)).cast("int")


def severity_band(score: Column | str = "target") -> Column:
    """'super toxic' above 0.8, 'toxic' above 0.5, else 'not toxic'."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s > 0.8, F.lit(SUPER_TOXIC))
            .when(s > 0.5, F.lit(TOXIC))
            .otherwise(F.lit(NOT_TOXIC)))
