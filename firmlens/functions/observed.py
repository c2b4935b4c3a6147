"""Row counts that Spark takes while tables are written, so that reports need no second pass."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCounts:
    """Number of rows by name, of DataFrames that were watched while a plan with them ran."""

    def __init__(self):
        self._watched: dict[str, tuple[Observation, DataFrame]] = {}

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, to be used in place of it in the plan whose run counts its rows."""
        seen = Observation()
        self._watched[name] = seen, df
        return df.observe(seen, F.count(F.lit(1)).alias("n"))

    def __getitem__(self, name: str) -> int:
        """The count; waits for the first run of the plan."""
        seen, df = self._watched[name]
        try:
            return seen.get["n"]
        except Py4JJavaError:
            # Adaptive execution skips the rest of a plan once it finds an empty table.
            return df.count()
