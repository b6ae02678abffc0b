"""As-of joins: match each row to the nearest earlier or later row of another table with the same key.

Both tables are unioned and sorted within each key, so the cost is that of a sort. A join on the key with an
inequality condition would produce a Cartesian product per patient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from scanledger.operators.ordered import FirstAfter, LastBefore, with_ordered_columns


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    name: str,
    forward: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """Add a struct column ``name`` to ``left`` with the latest strictly earlier ``right`` row of the same ``by`` key.

    Both tables must have the ``by`` and ``on`` columns, and the other ``right`` columns must not be null. The struct
    holds the ``right`` columns except ``by``, all null if there is no match. Ties in ``on`` are broken by taking
    the greatest row, ordered by the other columns.

    With ``forward``, match the earliest strictly later row instead and break ties by taking the smallest.
    With ``inclusive``, equal ``on`` values also match. Identical rows are deduplicated.
    """
    right_aliases = {
        column: f"_offered_{column}" for column in right.columns if column not in by
    }
    # For equal ``on`` values, sort the right rows into the search direction only if the join is inclusive.
    left_sorts_last = forward != inclusive
    combined = left.withColumn("_sorts_last", lit(left_sorts_last)).unionByName(
        right.select(
            *by,
            *on,
            lit(not left_sorts_last).alias("_sorts_last"),
            *[col(column).alias(alias) for column, alias in right_aliases.items()],
        ),
        allowMissingColumns=True,
    )
    right_value_cols = [
        alias for column, alias in right_aliases.items() if column not in on
    ]
    left_value_cols = [column for column in left.columns if column not in (*by, *on)]
    aggregate_cls = FirstAfter if forward else LastBefore
    matched = with_ordered_columns(
        combined,
        by,
        order=[*on, "_sorts_last", *right_value_cols, *left_value_cols],
        columns={
            f"_found_{column}": aggregate_cls(alias)
            for column, alias in right_aliases.items()
        },
        drop_copies=True,
    )
    match_struct = struct(
        *[col(f"_found_{column}").alias(column) for column in right_aliases]
    )
    return matched.filter(col("_sorts_last") == left_sorts_last).select(
        *left.columns, match_struct.alias(name)
    )
