"""Finding and replacing all matches of a pattern with built-in functions.

Splitting a text at a pattern gives the pieces between its matches, and
extracting the pattern gives the matches, so both lists together hold the whole
text, and the lengths of what stands before a match add up to its start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_all(text: Column, pattern: str, group: int = 0, likely: Column | None = None) -> Column:
    """Leftmost non-overlapping matches: start and end in code points, and value.

    ``value`` is the given group. Null texts give null. ``likely`` is a cheaper
    test that every text with a match passes.
    """
    likely = F.regexp_like(text, F.lit(pattern)) if likely is None else likely
    found = F.transform(
        F.arrays_zip(
            F.split(text, pattern, -1).alias("piece"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        ),
        lambda x: F.struct(
            F.length(x["piece"]).alias("before"), F.length(x["match"]).alias("size"), x["value"].alias("value")
        ),
    )
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def step(done: Column, x: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + x["before"]
        span = F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["value"].alias("value"))
        return F.when(x["size"].isNull(), done).otherwise(F.concat(done, F.array(span)))

    return F.when(likely, F.aggregate(found, none, step)).otherwise(
        F.when(text.isNotNull(), none)
    )


def replace_all(text: Column, pattern: str | Column, new: Callable[[Column], Column], likely: Column) -> Column:
    """The text with every match replaced by ``new(match)``; ``likely`` as above."""
    parts = F.transform(
        F.arrays_zip(
            F.split(text, pattern, -1).alias("piece"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        ),
        lambda x: F.concat(x["piece"], F.when(x["match"].isNotNull(), new(x["match"])).otherwise("")),
    )
    return F.when(likely, F.array_join(parts, "")).otherwise(text)
