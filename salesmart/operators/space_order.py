"""A file layout in which a filter on any of several columns finds its rows in few files.

Sorting by one column helps filters on that column alone. Here each column is cut into ranges with equally many
rows, and the bits of the range numbers take turns in one number (a Morton curve): rows
with near numbers are near in every column. The leading bits name the folder; inside it rows
follow the remaining bits, so that each file of a large folder covers a small part of it. Parquet's
smallest and largest values per file then let a reader skip most files.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column is cut into 2 ** BITS ranges.
BITS = 7
# Folders hold at least so many rows on average, and files at most so many.
ROWS_PER_FOLDER = 150
ROWS_PER_FILE = 1_000_000
# With eight ranges of each column, a filter on one value reads about an eighth.
FOLDER_BITS = 3

FOLDER = "cell"


def _interleaved(ranges: list[Column], bits: range) -> Column:
    """The given bits of all range numbers, the highest of each first."""
    number = F.lit(0).cast("long")
    for bit in reversed(bits):
        for r in ranges:
            number = number * 2 + F.shiftright(r, bit).bitwiseAND(F.lit(1))
    return number


def write_for_filters(df: DataFrame, columns: list[str], path: str) -> None:
    """Write ``df`` as Parquet under ``path``, laid out for filters on any of the numeric ``columns``.

    The stored rows are those of ``df``, which is read twice and so should be stored or checkpointed. The
    folder's number appears as column ``cell`` on reading, except for tables too small for folders. NULLs have a range of their own.
    """
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    wanted = [F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]
    sizes = df.agg(F.count(F.lit(1)).alias("_rows"), *wanted).first()  # one row of a few hundred numbers
    folder_bits = 0
    while folder_bits < FOLDER_BITS and sizes["_rows"] >= ROWS_PER_FOLDER * 2 ** (len(columns) * (folder_bits + 1)):
        folder_bits += 1
    names = [f"_range_{i}" for i in range(len(columns))]
    cuts = [[-math.inf, *sorted({float(v) for v in sizes[c] or [0]}), math.inf] for c in columns]
    numbered = Bucketizer(splitsArray=cuts, inputCols=columns, outputCols=names, handleInvalid="keep").transform(df)
    ranges = [F.least(F.col(n).cast("int"), F.lit(2**BITS - 1)) for n in names]
    ordered = (
        numbered.withColumns(
            {FOLDER: _interleaved(ranges, range(BITS - folder_bits, BITS)), "_within": _interleaved(ranges, range(BITS - folder_bits))}
        )
        .repartitionByRange(FOLDER, "_within")
        .sortWithinPartitions(FOLDER, "_within")
        .drop("_within", *names)
    )
    # A small table has no folders; an empty one still gets a file that states its columns.
    ordered = ordered if folder_bits else ordered.drop(FOLDER)
    writer = ordered.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    (writer.partitionBy(FOLDER) if folder_bits else writer).parquet(path)


def read_shares(stored: DataFrame, filters: dict[str, tuple[str, int, int]]) -> DataFrame:
    """Per filter the share of rows in files that it has to open: ``name``, ``read_share``.

    ``filters``: for each name a column with the smallest and largest value wanted. A file is skipped if its own
    values lie outside.
    """
    columns = sorted({column for column, _, _ in filters.values()})
    extremes = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]
    files = stored.groupBy(F.col("_metadata.file_path")).agg(F.count(F.lit(1)).alias("rows"), *extremes)
    opened = {n: (F.col(f"high_{c}") >= low) & (F.col(f"low_{c}") <= high) for n, (c, low, high) in filters.items()}
    share = lambda test: F.coalesce(F.try_divide(F.sum(F.when(test, F.col("rows"))), F.sum("rows")), F.lit(0.0))
    rows = files.agg(F.array(*[F.struct(F.lit(n).alias("name"), share(test).alias("read_share")) for n, test in opened.items()]).alias("r"))
    return rows.select(F.inline("r"))
