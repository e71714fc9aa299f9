"""Join helpers that keep large inputs from shuffling onto few tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest lookup side that is shipped whole to every task, in rows and in bytes as text.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 50_000_000


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup when it is small.

    The lookup side is counted first and, unless it only has numbers and the like, measured.  Only
    within both bounds is it broadcast, which keeps a key holding a large share of the big side from
    landing in a single shuffle task.  Beyond them the join is left to the planner (sort-merge with
    adaptive skew splitting).
    """
    small = lookup.count() <= max_rows
    if small and any(isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)) for f in lookup.schema):
        size = F.octet_length(F.to_json(F.struct(*lookup.columns)))
        small = (lookup.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_MAX_BYTES
    return big.join(F.broadcast(lookup) if small else lookup, on, how)
