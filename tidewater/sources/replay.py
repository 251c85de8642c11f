"""Recorded tables as streams.

``table_stream`` reads a table's own files, for jobs whose result doesn't depend on order.  ``ranges`` is for those
that need their input in order: it writes the table as one folder for each range of the order column.  Each folder
is read as one batch, by many tasks, and the same query goes on with the next one from its checkpoint.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.tables import read_table, table_path

ROWS_PER_RANGE = 1 << 22
#: A task reads about this many rows of a range.
ROWS_PER_FILE = 1 << 16
#: Bytes of files that one batch of ``table_stream`` takes.
BYTES_PER_BATCH = 1 << 36


def folder_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all Parquet files under ``path`` (a file or a folder) as a stream; every file is read once."""
    # As a pattern that fits one name only: Spark takes no single file otherwise.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(pattern)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream, in no given order."""
    return folder_stream(spark, table_path(folder, name), read_table(spark, folder, name).schema)


def ranges(table: DataFrame, order: str, out_dir: str, least: int = 2) -> list[str]:
    """Write ``table`` in ranges of ``order`` and return their folders, in order.

    Ranges are cut by rows, whatever gaps the order column has; rows of equal ``order`` stay together.  Small tables too
    have ``least`` ranges, if their rows suffice, and an empty one has one.
    """
    rows, most = table.agg(F.count("*"), F.max(order)).first()
    count = max(least, math.ceil(rows / ROWS_PER_RANGE))
    shares = [i / count for i in range(1, count)]
    ends = table.agg(F.percentile_approx(order, shares, max(10_000, 10 * count))).first()[0] or []
    ends = np.array(sorted({end for end in ends if end < most}), np.int64)

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, values))

    if not rows:
        table.write.parquet(f"{out_dir}/range=0")
    else:
        files = max(1, rows // count // ROWS_PER_FILE)
        table.withColumn("range", range_of(order)).repartition("range", F.pmod(F.xxhash64(order), F.lit(files))) \
            .write.partitionBy("range").parquet(out_dir)
    return [f"{out_dir}/range={number}" for number in range(len(ends) + 1)]
