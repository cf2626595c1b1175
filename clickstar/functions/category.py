"""Dotted category paths such as ``electronics.audio.headphone``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.schemas import CATEGORY_DEPTH


def category_levels(code: Column | str, depth: int = CATEGORY_DEPTH) -> list[Column]:
    """The first ``depth`` segments of a path split at every '.'.

    A level is NULL when the path is shorter (or NULL); deeper segments are
    discarded; two dots in a row give an empty segment. ``get`` returns NULL
    past the end, so this is safe with ANSI mode on.
    """
    parts = F.split(F.col(code) if isinstance(code, str) else code, r"[.]")
    return [F.get(parts, i).alias(f"category_level_{i + 1}") for i in range(depth)]


def top_level(code: Column | str) -> Column:
    """The part of the path before the first '.', or all of it."""
    return category_levels(code, 1)[0]
