"""Faulty rows of deliveries, so that a refused delivery can be mended and sent again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferwatch.functions.columns import parse_event_time_text
from transferwatch.operators.validation import missing_cell
from transferwatch.schema import BATCH_REQUIRED_COLUMNS, MISSING_WORDS


def missing_value(df: DataFrame, column: str, missing_words: list[str]) -> Column:
    """True when the cell is null, NaN or exactly one of ``missing_words``."""
    missing = missing_cell(df, column)
    if missing_words and isinstance(df.schema[column].dataType, T.StringType):
        missing = missing | F.col(column).isin(missing_words)
    return missing


def find_faults(batch: DataFrame, missing_words: list[str] = MISSING_WORDS) -> DataFrame:
    """Every delivered row with the names of its ``missing`` required columns, ``bad_time`` and whether it is ``sound``."""
    absent = {c: missing_value(batch, c, missing_words) for c in BATCH_REQUIRED_COLUMNS}
    missing = F.concat_ws(",", *(F.when(fault, F.lit(c)) for c, fault in absent.items()))
    bad_time = ~absent["EventTime"] & parse_event_time_text("EventTime").isNull()
    return batch.withColumns({"missing": missing, "bad_time": bad_time}).withColumn("sound", (F.col("missing") == "") & ~F.col("bad_time"))
