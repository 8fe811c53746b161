"""SQL over named aggregates.

Aggregates can be handed to SQL by name without registering global views:
``spark.sql`` substitutes DataFrames passed as keyword arguments for
``{name}`` placeholders.  This works the same in a batch job and inside a
micro-batch callback (using the micro-batch's own session).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sql_over(sql_text: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql_text`` with each ``{name}`` bound to the DataFrame ``name``."""
    if not tables:
        raise ValueError("sql_over needs at least one named DataFrame")
    session = next(iter(tables.values())).sparkSession
    return session.sql(sql_text, **tables)


def views_join_sql(by_cov: DataFrame, totals: DataFrame, keys: Sequence[str], view_code: int = 0) -> DataFrame:
    """Right join of the ``cov = view_code`` counts to the totals on ``keys``,
    written in SQL: each total with its view count, NULL where none matched
    (NULL keys never match)."""
    on = " AND ".join(f"c.{k} = t.{k}" for k in keys)
    cols = ", ".join(f"t.{k}" for k in keys)
    text = (
        f"SELECT {cols}, t.total, c.events AS views "
        f"FROM {{by_cov}} c RIGHT JOIN {{totals}} t ON {on} AND c.cov = {int(view_code)}"
    )
    return sql_over(text, by_cov=by_cov, totals=totals)
