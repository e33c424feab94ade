"""Comma-separated exports whose columns are found by each file's own header.

Branch offices export the same table with columns in another order, case or number,
so nothing can be read by position.  Lines are split with one regular
expression and matched with the header of their file; a line break never occurs
within a field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
"""A field in double quotes, with "" for a quote within it, or a field without any."""


def split_fields(line: Column) -> Column:
    """The fields of a line; an empty one is null unless quoted.  Null for a blank line or broken quoting."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), F.lit(1))
    text = lambda x: F.when(x.startswith('"'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).when(x != "", x)
    whole = line.rlike(f"^{FIELD}(?:,{FIELD})*+\\z") & ~line.rlike("^\\s*+\\z")
    return F.when(whole, F.transform(found, text))


def by_header(lines: DataFrame, columns: Sequence[str], omitted: Mapping[str, str] | None = None) -> DataFrame:
    """Every line (file_name, line_id, line) but the headers, with the text of its ``columns``.

    The line with a file's lowest ``line_id`` is its header; case and spaces around names
    don't matter, other columns are ignored.  A column that the header lacks holds its
    value in ``omitted``, else null.  ``broken`` marks lines with bad quoting or another number of
    fields than the header; their columns are null.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_id").alias("_first"), F.min_by("line", "line_id").alias("_header"))
    names = F.transform(split_fields(F.col("_header")), lambda x: F.lower(F.regexp_replace(x, "^\\s++|\\s++$", "")))
    rows = (lines.join(headers.select("file_name", "_first", names.alias("_names")), "file_name").where("line_id != _first")
            .withColumn("_fields", split_fields(F.col("line"))))
    broken = F.coalesce(F.size("_fields") != F.size("_names"), F.lit(True)) | F.col("_fields").isNull()
    rows = rows.withColumn("broken", broken)
    values = []
    for name in columns:
        place = F.array_position("_names", name).cast("int")
        value = F.when(place > 0, F.try_element_at("_fields", place)).otherwise(F.lit((omitted or {}).get(name)))
        values.append(F.when(~F.col("broken"), value).cast("string").alias(name))
    return rows.select("file_name", "line_id", "line", "broken", *values)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines (file_name, line_id, line) of the text files at ``path``, ``line_id`` ascending within a file."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        # Blocks of a file are read in any order; within one, ids ascend.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("line_id"), F.col("value").alias("line"))
