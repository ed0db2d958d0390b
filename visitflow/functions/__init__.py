"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from visitflow.functions.flags import conversion_flag, organic_flag
from visitflow.functions.numeric import (
    guarded_ratio,
    nan_to_null,
    pearson,
    round_half_even,
)
from visitflow.functions.names import glob_matches
from visitflow.functions.storage import coarse_storage_types

__all__ = [
    "coarse_storage_types",
    "conversion_flag",
    "glob_matches",
    "guarded_ratio",
    "nan_to_null",
    "organic_flag",
    "pearson",
    "round_half_even",
]
