"""Import of exported visits into the appointment table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.schema import APPOINTMENT
from clinicflow.session import materialize
from clinicflow.sources.exports import by_header

IDS = ("appointment_id", "patient_id", "doctor_id")
REQUIRED = (*IDS, "starts_at")
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _typed(name: str) -> Column:
    """The value a field spells, or null: ids in digits only, times as yyyy-MM-dd HH:mm:ss."""
    text, form = F.col(name), r"^[0-9]+\z" if name in IDS else TIME_TEXT
    return F.when(text.rlike(form), text.try_cast(APPOINTMENT.schema[name].dataType))


def import_visits(lines: DataFrame, appointment: DataFrame) -> DataFrame:
    """Judge exported lines (file_name, line_id, line); returns each but the headers with its ``outcome`` and visit columns.

    The first that applies: BAD_LINE, BAD_VALUE, MISSING_FIELD, EXISTS (the visit is in
    ``appointment``), REPEATED (an earlier line has the same visit), LOADED.  Visit
    columns are set for LOADED lines only.  Importing the same lines into a table with the
    loaded visits loads none.
    """
    columns = APPOINTMENT.schema.fieldNames()
    rows = by_header(lines, columns, {"status": APPOINTMENT.defaults["status"]})
    bad = [F.col(c).isNotNull() & _typed(c).isNull() for c in REQUIRED]
    failure = (F.when(F.col("broken"), F.lit("BAD_LINE"))
               .when(F.greatest(*bad), F.lit("BAD_VALUE"))
               .when(F.greatest(*[F.col(c).isNull() for c in REQUIRED]), F.lit("MISSING_FIELD")))
    judged = rows.select("file_name", "line_id", "line", failure.alias("failure"),
                         *[(_typed(c) if c in REQUIRED else F.col(c)).alias(c) for c in columns])
    known = appointment.select("appointment_id").distinct().withColumn("_known", F.lit(True))
    judged = materialize(judged.join(known, "appointment_id", "left").withColumn(
        "failure", F.coalesce("failure", F.when(F.col("_known"), F.lit("EXISTS")))).drop("_known"))
    first = judged.where("failure is null").groupBy("appointment_id").agg(F.min("line_id").alias("_first"))
    outcome = F.coalesce("failure", F.when(F.col("line_id") > F.col("_first"), F.lit("REPEATED")), F.lit("LOADED"))
    return (judged.join(first, "appointment_id", "left").withColumn("outcome", outcome)
            .select("file_name", "line_id", "line", "outcome", *[F.when(F.col("outcome") == "LOADED", F.col(c)).alias(c) for c in columns]))
