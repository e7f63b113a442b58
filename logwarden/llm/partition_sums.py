"""Sums of fixed-size arrays that tasks compute over their partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"slot": rows["slot"][:1], "part": [np.sum(list(rows["part"]), axis=0)]})


def summed_rows(parts: DataFrame, count: int, width: int) -> np.ndarray:
    """Add up ``parts(slot, part)`` by slot into a matrix of ``count`` rows and ``width`` columns.

    Tasks deliver their share of the matrix row by row; executors add the shares, and only the
    sum, whose size doesn't depend on the data, comes to the driver. Missing slots are zero.
    """
    total = np.zeros((count, width))
    for row in parts.groupBy("slot").applyInPandas(_add_up, "slot int, part array<double>").collect():
        total[row["slot"]] = row["part"]
    return total
