"""Streams give the batch result for any split into micro-batches, across a restart, without repeats."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from clinicflow.operators import access
from clinicflow.plans import jobs
from clinicflow.schema import FEEDS
from clinicflow.sources.tables import read_clinic, read_feed, read_table
from clinicflow.streaming import access as access_stream
from clinicflow.streaming import items as item_stream


def _split(df, key, parts, dest, name, redeliver=True):
    """Write ``df`` as ``parts`` files in ``key`` order, the first rows of part 0 delivered again in the last."""
    rows = sorted(df.collect(), key=lambda r: r[key])
    size = max(1, len(rows) // parts)
    chunks = [rows[i * size:(i + 1) * size] for i in range(parts - 1)] + [rows[(parts - 1) * size:]]
    if redeliver:
        chunks[-1] = chunks[-1] + chunks[0][:5]
    schema = df.schema
    for i, chunk in enumerate(chunks):
        table = pa.Table.from_pylist([r.asDict() for r in chunk],
                                     schema=pa.schema([(f.name, _arrow(f.dataType)) for f in schema.fields]))
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return len(chunks)


def _arrow(t):
    name = t.typeName()
    return {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
            "date": pa.date32(), "boolean": pa.bool_()}.get(name) or (
        pa.list_(pa.string()) if name == "array" else pa.decimal128(t.precision, t.scale))


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _landing(spark, tiny, name, key, parts=3, redeliver=True):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_feed(spark, tiny, name) if name in FEEDS else read_table(spark, tiny, name)
    _split(src, key, parts, dest, name, redeliver)
    return dest


def _out(spark):
    return spark.sparkContext.getCheckpointDir() + "/stream-" + os.urandom(6).hex()


def test_item_stream_admits_like_one_batch(spark, tiny):
    t = read_clinic(spark, tiny)
    landing = _landing(spark, tiny, "invoice_item", "item_id", parts=5)
    out = _out(spark)
    got = item_stream.stream_invoice_items(spark, t, landing, out, "invoice_item-*.parquet", 1)
    items = read_table(spark, tiny, "invoice_item")
    whole = item_stream.judge_items(t, items, items.limit(0))
    assert sorted(got.collect()) == sorted(whole.select("item_id", "outcome").collect())
    admitted = whole.where(F.col("outcome") == "ADMITTED")
    sums = {r.invoice_id: (r.s, r.n) for r in admitted.groupBy("invoice_id").agg(
        F.sum("amount").alias("s"), F.count("*").alias("n")).collect()}
    assert {r.invoice_id: (r.total, r.received) for r in item_stream.invoice_totals(spark, t, out).collect()} == {
        r.invoice_id: sums.get(r.invoice_id, (r.total, 0)) for r in t.invoice.collect()}
    summary = item_stream.monthly_summary(spark, t, out)
    from clinicflow.operators.reports import monthly_billing
    want = monthly_billing(t.with_tables(invoice_item=admitted.drop("outcome")))
    assert sorted(summary.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_item_rules_on_made_up_rows(spark):
    # Made-up rows: visit 1 completed, visit 2 scheduled; invoice 10 exists, invoice 99 does not.
    t = read_clinic_stub(spark)
    items = spark.createDataFrame(
        [(1, 99, 1, "5.00"), (2, 10, 1, "5.00"), (3, 10, 1, "6.00"), (4, 10, 2, "1.00"), (5, 10, 1, None)],
        "item_id bigint, invoice_id bigint, appointment_id bigint, amount string"
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    got = {r.item_id: r.outcome for r in item_stream.judge_items(t, items, items.limit(0)).collect()}
    assert got == {1: "UNKNOWN_INVOICE", 2: "ADMITTED", 3: "ALREADY_BILLED", 4: "NOT_COMPLETED", 5: "BAD_AMOUNT"}


def read_clinic_stub(spark):
    from clinicflow.schema import TABLES
    from clinicflow.sources.tables import ClinicTables
    frames = {n: spark.createDataFrame([], s.schema) for n, s in TABLES.items()}
    frames["appointment"] = spark.createDataFrame(
        [(1, 1, 1, None, "COMPLETED", None), (2, 1, 1, None, "SCHEDULED", None)], TABLES["appointment"].schema)
    frames["invoice"] = spark.createDataFrame([(10, 1, None, None, "PENDING")], TABLES["invoice"].schema)
    return ClinicTables(**frames)


def test_access_stream_equals_batch(spark, tiny):
    landing = _landing(spark, tiny, "access_log", "event_id")
    got = access_stream.stream_access_audit(spark, landing, _out(spark), "access_log-*.parquet", 1)
    want = access.audit_access(read_feed(spark, tiny, "access_log"))
    assert got.count() == want.count()
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("files", [1, 3])
def test_feed_stored_as_a_folder_is_read_whole(spark, sf_small, tmp_path, files):
    spark.read.parquet(f"{sf_small}/access_log.parquet").repartition(files).write.parquet(f"{tmp_path}/access_log.parquet")
    streamed = jobs.stream_access_audit(spark, str(tmp_path))
    assert streamed.count() == jobs.audit_access(spark, str(tmp_path)).count() > 0
