"""Emotion score maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dominant_emotion(m="emotions") -> Column:
    """Key with the highest score; the first key in stored map order wins a tie; null for a null or empty map."""
    m = F.col(m) if isinstance(m, str) else m
    values = F.map_values(m)
    pos = F.array_position(values, F.array_max(values))
    return F.when(F.size(m) > 0, F.get(F.map_keys(m), (pos - 1).cast("int")))
