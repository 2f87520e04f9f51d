"""Positions of regular-expression matches as column expressions (no Python at run time).

Spark returns the matches of a pattern and the pieces between them, but no positions.  Adding
up the lengths of both gives them, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def _running(lengths: Column, start: Column) -> Column:
    """``start`` followed by the running totals of ``lengths`` on top of it."""
    return F.aggregate(lengths, F.array(start),
                       lambda seen, x: F.concat(seen, F.array(F.element_at(seen, -1) + x)))


def running_totals(lengths: Column) -> Column:
    """Running totals of an array of integers, the first one included.

    Appending to an array copies it, so totals are built in blocks of ``BLOCK`` elements and
    the cost stays close to linear for texts with very many matches.
    """
    block = lambda b: F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))
    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int"))
    offsets = _running(F.transform(blocks, lambda b: F.aggregate(block(b), F.lit(0), lambda s, x: s + x)),
                       F.lit(0))
    return F.flatten(F.transform(
        blocks, lambda b: F.slice(_running(block(b), F.element_at(offsets, b + 1)), F.lit(2), F.lit(BLOCK))))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first and not overlapping."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, pattern: str, found: Column) -> Column:
    """``array<struct<start, end, value>>`` for ``found``, the column of :func:`matches` on the same text.

    Positions count code points from 0, the end excluded.  Pass ``found`` as a column that is
    already computed, so that texts without a match are searched once only.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, hit: F.length(gap) + F.length(hit))
    spans = F.zip_with(running_totals(steps), found, lambda end, hit: F.struct(
        (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value")))
    return F.when(F.size(found) > 0, spans).otherwise(none)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span in the order given, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
