"""What insurers still owe, and whether amounts and insurers were billed rightly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.schema import TOTAL
from clinicflow.sources.tables import ClinicTables


def invoice_aging(t: ClinicTables, day: str) -> DataFrame:
    """Pending invoices per insurer and age on ``day``: how many, the oldest, and the amount due.

    The amount due is summed from the items, since stored totals may be stale.
    Invoices of an unknown insurer are listed without a name.
    """
    age = F.datediff(F.lit(day).cast("date"), "issued_on")
    band = (F.when(age.isNull(), "undated").when(age < 0, "future").when(age <= 30, "0-30").when(age <= 60, "31-60")
            .when(age <= 90, "61-90").otherwise("over 90"))
    pending = t.invoice.where(F.col("status") == "PENDING").select("invoice_id", "insurer_id", "issued_on", band.alias("age_band"))
    group = ["insurer_id", "age_band"]
    invoices = pending.groupBy(*group).agg(F.count("*").alias("invoices"), F.min("issued_on").alias("oldest_issued_on"))
    due = (pending.select("invoice_id", *group).join(t.invoice_item.select("invoice_id", "amount"), "invoice_id")
           .groupBy(*group).agg(F.sum("amount").alias("due")))
    names = t.insurer.select("insurer_id", F.col("name").alias("insurer"))
    return invoices.join(due, group, "left").join(names, "insurer_id", "left").select(
        "insurer_id", "insurer", "age_band", "invoices", "oldest_issued_on",
        F.coalesce("due", F.lit(0)).cast(TOTAL).alias("amount_due"))


def audit_billed_amounts(t: ClinicTables) -> DataFrame:
    """Items whose amount is missing, differs from the price of the visit's procedures, or cannot be checked in full.

    A missing quantity counts as 1.  Procedures without a price add nothing to
    ``expected`` and are counted in ``unpriced_lines``.
    """
    prices = t.price_list.select("procedure_id", "price")
    recorded = (t.appointment_procedure.join(prices, "procedure_id", "left").groupBy("appointment_id").agg(
        F.sum(F.col("price") * F.coalesce("quantity", F.lit(1))).alias("price"), F.count("*").alias("lines"),
        F.count_if(F.col("price").isNull()).alias("unpriced_lines")))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (t.invoice_item.select("item_id", "appointment_id", "amount").join(recorded, "appointment_id", "left")
            .select("item_id", "appointment_id", "amount", F.coalesce("price", F.lit(0)).cast("decimal(38,2)").alias("expected"),
                    number("lines"), number("unpriced_lines"))
            .where(~F.col("amount").eqNullSafe(F.col("expected")) | (F.col("unpriced_lines") > 0)))


def judge_billed_insurers(t: ClinicTables, starts: DataFrame) -> DataFrame:
    """Each billed item with its invoice, whether the billed insurer covered the patient that day, and which insurer was due.

    ``verdict`` is the first that applies: UNDATED (visit without a time), COVERED,
    OTHER_INSURER (only cards of others were in force), NOT_STARTED or EXPIRED (the
    billed insurer's card was not yet, or no longer, valid), NO_CARD.  Due is the card
    in force that expires last, open-ended ones after all dated ones.  A missing bound
    does not limit a card.  Items without their invoice or visit are left out.

    Cards are joined as rows, so that adaptive execution can split a patient with very many
    visits.  Of a patient's cards that are equal but for their id and number, one is enough.
    """
    last = F.coalesce(-F.unix_date("valid_until"), F.lit(2**31 - 1))
    cards = (t.coverage.where(F.col("patient_id").isNotNull()).join(starts, "coverage_id", "left")
             .groupBy("patient_id", F.col("insurer_id").alias("card_insurer_id"), "valid_from", "valid_until")
             .agg(F.min("coverage_id").alias("coverage_id")))
    billed = (t.invoice_item.select("item_id", "invoice_id", "appointment_id")
              .join(t.invoice.select("invoice_id", F.col("insurer_id").alias("billed_insurer_id")), "invoice_id")
              .join(t.appointment.select("appointment_id", "patient_id", F.to_date("starts_at").alias("day")), "appointment_id"))
    in_force = (F.coalesce(F.col("valid_from") <= F.col("day"), F.col("coverage_id").isNotNull())
                & F.coalesce(F.col("valid_until") >= F.col("day"), F.lit(True)))
    own = F.col("card_insurer_id") == F.col("billed_insurer_id")
    found = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    item = ["item_id", "invoice_id", "appointment_id", "billed_insurer_id", "day"]
    judged = billed.join(cards, "patient_id", "left").groupBy(*item).agg(
        found(own & in_force).alias("covered"), found(own).alias("own"), found(own & (F.col("valid_from") > F.col("day"))).alias("early"),
        F.min(F.when(in_force, F.struct(last.alias("order"), "coverage_id", "card_insurer_id"))).alias("due"))
    verdict = (F.when(F.col("day").isNull(), "UNDATED").when(F.col("covered"), "COVERED").when(F.col("due").isNotNull(), "OTHER_INSURER")
               .when(F.col("early"), "NOT_STARTED").when(F.col("own"), "EXPIRED").otherwise("NO_CARD"))
    return judged.select(*item[:4], verdict.alias("verdict"), F.when(F.col("day").isNotNull(), F.col("due.card_insurer_id")).alias("due_insurer_id"))


def audit_billed_coverage(t: ClinicTables, starts: DataFrame) -> DataFrame:
    """For each billed visit, whether the billed insurer covered the patient that day, and which insurer was due."""
    return judge_billed_insurers(t, starts).drop("invoice_id")
