"""Global 1-based positions without funnelling the data through one partition.

``row_number()`` over an unpartitioned window moves every row into a single task. Instead the rows
are range-sorted across partitions, numbered inside each partition, and shifted by the sizes of the
partitions before them. Only one small row per partition is aggregated centrally. The sorted,
numbered rows are written once to the shared checkpoint folder, so both passes see the same ids,
even if an executor is lost and a partition would otherwise be recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  dtype: str = "bigint") -> DataFrame:
    """Add the 1-based position of each row in the given total order."""
    columns = df.columns
    numbered = materialize(
        df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select(*columns, (F.col("_offset") + local + 1).cast(dtype).alias(name))
    )
