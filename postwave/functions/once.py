"""Keep costly derived columns from being re-evaluated by downstream operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so their columns are evaluated once.

    Catalyst pushes a filter on a derived column down through projections by
    substituting the column's full expression; for the decoder that would
    repeat every JSON parse inside the filter (and overflow the 64 KB method
    limit of generated code).  Filters and aggregates cannot be pushed through
    a generator, so downstream operators reference the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
