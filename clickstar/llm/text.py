"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
