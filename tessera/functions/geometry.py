"""Vector math on scalar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm3(x: Column, y: Column, z: Column) -> Column:
    """Euclidean length of (x, y, z)."""
    return F.sqrt(x * x + y * y + z * z)


def distance3(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> Column:
    """Euclidean distance between two 3-D points."""
    return norm3(a[0] - b[0], a[1] - b[1], a[2] - b[2])
