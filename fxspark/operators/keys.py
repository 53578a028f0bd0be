"""Key rules of the stored tables, as DataFrame operators.

``first_by`` keeps one row per key, the first in a given order (a primary key
where the first insert wins). ``unseen_rows`` keeps incoming rows whose key
is not stored yet (an insert that skips conflicts). Both are built so that a
key repeated many times, or a stored table far larger than the input, does
not land in one task: ``first_by`` is a partial aggregate, ``unseen_rows`` an
anti join that adaptive execution can broadcast or split when skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the row that comes first by ``order`` (ascending).

    Implemented as ``min(struct(order..., row...))``, which Spark combines
    inside each task before the shuffle. Rows equal in every order column
    are copies, so either may be kept.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(c) for c in rest])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def unseen_rows(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key has no row in ``stored`` (stored rows win)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    known = stored.select(*keys).where(present)
    return incoming.join(known, keys, "left_anti")
