"""The two 0/1 labels of the curated tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitflow.schemas import CONVERSION_ACTIONS, ORGANIC_MEDIUMS


def conversion_pattern(actions: Iterable[str] = CONVERSION_ACTIONS) -> str:
    """Java regex matching any of the actions anywhere in the text."""
    return "|".join(re.escape(a) for a in actions)


def conversion_flag(action: Column | str, actions: Iterable[str] = CONVERSION_ACTIONS) -> Column:
    """1 when the event action contains any conversion action (case-sensitive
    substring), else 0; null only when the action is null."""
    col = F.col(action) if isinstance(action, str) else action
    return col.rlike(conversion_pattern(actions)).cast("int")


def organic_flag(medium: Column | str, mediums: Iterable[str] = ORGANIC_MEDIUMS) -> Column:
    """1 when utm_medium equals one of the organic mediums exactly, else 0
    (a null medium gives 0)."""
    col = F.col(medium) if isinstance(medium, str) else medium
    return F.when(col.isin(*mediums), F.lit(1)).otherwise(F.lit(0))
