"""Deliveries that arrive as plain CSV files, each with a header of its own.

Spark binds the columns of several CSV files by position.  Here every file's first row tells where its
columns are, so files may order them differently and add others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.operators.joins import join_profile
from transferwatch.schema import BATCH_REQUIRED_COLUMNS, MISSING_WORDS, P2P_BATCH_COLUMNS
from transferwatch.sources.exports import CSV_OPTIONS, CSV_READ_OPTIONS
from transferwatch.sources.workspace import stored


def read_csv_deliveries(
    spark: SparkSession, path: str, delivery: Column | None = None, missing_words: list[str] = MISSING_WORDS
) -> DataFrame:
    """Rows of all CSV files under ``path`` as ``scan_p2p_batch`` gives them, one ``batch_id`` for each file.

    ``delivery`` computes the id from the column ``file`` (the file's path; a hash of it by default).  Cells that are one
    of ``missing_words``, can't be read or belong to an absent column are null.  ``absent`` names the required columns
    that the file lacks, and the map ``others`` holds its further columns.  Columns without a name are ignored.
    """
    files = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    widest = spark.read.options(**files).text(path).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(widest))
    raw = spark.read.schema(schema).options(**{**CSV_READ_OPTIONS, "header": "false"}, **files).csv(path)
    cells = F.array(*(F.col(f"c{i}") for i in range(widest)))
    # A file with quoted line breaks is read by one task from its start, so its first row has the smallest number.
    rows = stored(raw.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"), cells.alias("cells")), "csv_deliveries")
    headers = rows.groupBy("file").agg(F.min("place").alias("first"), F.min_by("cells", "place").alias("names"))
    named = join_profile(rows, headers, ["file"]).filter("place > first")

    # Of columns with equal names the first counts.
    first = lambda c, i: (F.coalesce(c["names"], F.lit("")) != "") & (F.array_position("names", c["names"]) == i + 1)
    filled = F.filter(F.arrays_zip("names", "cells"), first)
    row = named.select("file", "names", F.map_from_entries(filled).alias("row"))

    def cell(name: str) -> Column:
        value = F.when(~F.col("row")[name].isin(missing_words), F.col("row")[name]) if missing_words else F.col("row")[name]
        kind = P2P_BATCH_COLUMNS[name]
        return (value if kind == "string" else value.try_cast(kind)).alias(name)

    absent = F.array_except(F.array(*map(F.lit, BATCH_REQUIRED_COLUMNS)), F.filter("names", lambda n: n.isNotNull()))
    return row.select(
        (F.xxhash64("file") if delivery is None else delivery).cast("long").alias("batch_id"),
        F.lit(None).cast("long").alias("row_idx"),
        *map(cell, BATCH_REQUIRED_COLUMNS),
        F.lit(None).cast("string").alias("memo"),
        F.concat_ws(",", absent).alias("absent"),
        F.map_filter("row", lambda name, _: ~name.isin(BATCH_REQUIRED_COLUMNS)).alias("others"),
    )


def write_csv_deliveries(scored: DataFrame, path: str) -> None:
    """One folder of CSV for each ``delivery``, with a header and no index; ``others`` becomes columns again.

    All folders have the same columns: those that a delivery lacked are empty there.
    """
    names = [r[0] for r in scored.select(F.explode(F.map_keys("others")).alias("name")).distinct().orderBy("name").collect()]
    taken = {c.lower() for c in scored.columns}
    others = [F.col("others")[n].alias(n if n.lower() not in taken else f"{n}_delivered") for n in names]
    columns = [c for c in scored.columns if c != "others"]
    scored.select(*columns, *others).write.options(**CSV_OPTIONS).partitionBy("delivery").csv(path)
