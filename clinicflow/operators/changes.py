"""Table changes expressed as new DataFrames: id assignment, idempotent inserts, upserts,
conditional updates, defaults and guarded deletes.

Parquet tables are immutable, so every change returns the new table; a job
writes it to a fresh folder and never overwrites a path it is reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.calendar import as_of_date
from clinicflow.schema import TableSpec
from clinicflow.session import materialize

PLACE_BITS = 33
"""``monotonically_increasing_id`` keeps a row's place within its partition in so many low bits."""


def next_id_base(table: DataFrame, id_col: str) -> int:
    """Largest id in ``table``, or 1 when it is empty, so the first generated id is then 2."""
    top = table.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top)


def number_rows(df: DataFrame, order: list[str], name: str, first: int = 0) -> DataFrame:
    """Add ``name`` = ``first``, ``first`` + 1, ... in the order of the columns ``order``, nulls first.

    Rows are range-partitioned by these columns, numbered within each
    partition by its own task, and shifted by the row counts of the partitions
    before it, so no task sees more than its range.  Where ``order`` tells all
    rows apart the result is the same however the input is partitioned.  Range
    bounds come from a sample, which reads ``df`` once more: pass a stored frame
    if its plan is costly.
    """
    # Bounds are sampled anew in each run of a plan, so partitions and places are stored together.
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_place", PLACE_BITS)))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.join(F.broadcast(before), "_range")  # one row for each partition
            .withColumn(name, (F.lit(first) + F.col("_before") + place).cast("bigint"))
            .drop("_range", "_place", "_before"))


def insert_ignore(target: DataFrame, rows: DataFrame, keys: list[list[str]], order_col: str) -> DataFrame:
    """Rows of ``rows`` an insert-or-skip load would add to ``target``, plus ``target`` itself.

    Rows are applied in ``order_col`` order and a row is skipped when any of its
    unique ``keys`` is already present.  The first key must be unique within
    ``rows`` (as a primary key is); for each further key the first row wins.
    The earliest row per key is chosen with a map-side combined ``min`` over a
    struct, never a window, so a key repeated by many rows stays cheap.
    Loading the result again adds nothing.
    """
    cols = rows.columns
    fresh = rows
    for key in keys:
        fresh = fresh.join(target.select(*key), key, "left_anti")
    for key in keys[1:]:
        rest = [c for c in cols if c not in key and c != order_col]
        first = (fresh.groupBy(*key)
                 .agg(F.min(F.struct(order_col, *rest)).alias("_first")))
        fresh = first.select(*key, F.col(f"_first.{order_col}").alias(order_col),
                             *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*cols)
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, rows: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """Insert ``rows`` or overwrite ``value_cols`` of every target row with the same key.

    ``rows`` must hold one row per key and be cheap to read twice.  Matched target
    rows take the new values, unmatched target rows stay as they are (repeats
    included), unmatched new rows are added.  Both joins leave the large target
    in place when ``rows`` is small.
    """
    new = rows.select(*key, F.struct(*value_cols).alias("_new"))
    updated = target.join(new, key, "left").select(
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in value_cols else F.col(c)
          for c in target.columns])
    added = rows.select(*key, *value_cols).join(target.select(*key), key, "left_anti")
    return updated.unionByName(added, allowMissingColumns=True)


def update_where(target: DataFrame, keys: DataFrame, key: list[str], values: dict[str, Column]) -> DataFrame:
    """Set columns on the target rows whose key appears in ``keys``; other rows are unchanged."""
    hits = keys.select(*key).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(hits, key, "left")
    out = [F.when(F.col("_hit"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
           for c in target.columns]
    return joined.select(*out)


def apply_defaults(rows: DataFrame, spec: TableSpec, as_of: str) -> DataFrame:
    """Add the table's omitted columns with their defaults; an explicit null stays null.

    Defaults: visit and invoice status, quantity 1, issue date ``as_of`` and a zero total.
    Columns without a default are added as nulls so the result has the table layout.
    """
    fields = {f.name: f.dataType for f in spec.schema.fields}
    out = rows
    for name, dtype in fields.items():
        if name in rows.columns:
            continue
        default = spec.defaults.get(name)
        if default == "as_of_date":
            value = as_of_date(as_of)
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        out = out.withColumn(name, value.cast(dtype))
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in fields.items()])


def guarded_delete(appointment: DataFrame, candidates: DataFrame, lines: DataFrame,
                   items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete ``candidates`` (visit ids) from ``appointment`` unless protected or referenced.

    Returns ``(outcomes, remaining)``.  outcome is PROTECTED for a visit whose
    status is exactly 'COMPLETED' (a null status is not protected), REFERENCED
    when a procedure line or invoice item points to it, else DELETED.  Each row
    is judged on its own.
    """
    referenced = (lines.select("appointment_id").unionByName(items.select("appointment_id"))
                  .distinct().withColumn("_referenced", F.lit(True)))
    judged = (appointment.join(candidates.select("appointment_id").distinct(), "appointment_id", "left_semi")
              .join(referenced, "appointment_id", "left")
              .select("appointment_id",
                      F.when(F.col("status").eqNullSafe("COMPLETED"), F.lit("PROTECTED"))
                       .when(F.col("_referenced"), F.lit("REFERENCED"))
                       .otherwise(F.lit("DELETED")).alias("outcome")))
    deleted = judged.where(F.col("outcome") == "DELETED").select("appointment_id")
    remaining = appointment.join(deleted, "appointment_id", "left_anti")
    return judged, remaining
