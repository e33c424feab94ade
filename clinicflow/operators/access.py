"""Audit of database accesses against the clinic's role policy.

Each log row names an account, the roles it held, an object and an action.
A row is allowed when any of its roles grants the action on the object;
names compare after trimming spaces and ignoring case; anything not granted
is denied, as are rows with a null user, object, action or role list.

The policy is a fixed set of a few hundred grants, so it is compiled into a
hash-set membership test evaluated inside each task: labelling the log
needs no join and no shuffle beyond collapsing redelivered events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.tables import distinct_feed

# The nine tables, two reports, four routines and the id sequences of the single-key tables.
TABLES = ["patient", "doctor", "insurer", "coverage", "appointment", "procedure", "appointment_procedure",
          "invoice", "invoice_item"]
VIEWS = ["daily_agenda", "monthly_billing"]
ROUTINES = ["completed_by_insurer", "appointments_on_date", "book_appointment", "complete_and_bill"]
SEQUENCES = [f"{t}_id_seq" for t in TABLES if t != "appointment_procedure"]
ANY_ACTION = "*"

ADMIN = "clinic_admin"
FRONT_DESK = "front_desk"
BILLING = "billing"

READ_WRITE = ["SELECT", "INSERT", "UPDATE"]
SEQUENCE_USE = ["USAGE", "SELECT"]

POLICY: dict[str, list[tuple[list[str], list[str]]]] = {
    ADMIN: [(TABLES + VIEWS + ROUTINES + SEQUENCES, [ANY_ACTION])],
    FRONT_DESK: [
        (["patient", "coverage", "appointment"], READ_WRITE),
        (["doctor", "insurer", "procedure", "daily_agenda"], ["SELECT"]),
        (["appointments_on_date", "book_appointment"], ["EXECUTE"]),
        (["patient_id_seq", "coverage_id_seq", "appointment_id_seq"], SEQUENCE_USE),
    ],
    BILLING: [
        (["appointment_procedure", "invoice", "invoice_item"], READ_WRITE),
        (["patient", "doctor", "insurer", "appointment", "procedure", "monthly_billing"], ["SELECT"]),
        (["completed_by_insurer", "complete_and_bill"], ["EXECUTE"]),
        (["invoice_id_seq", "invoice_item_id_seq"], SEQUENCE_USE),
    ],
}
"""role -> [(objects, actions)]; ``*`` grants every action on the objects."""


def grants() -> list[tuple[str, str, str]]:
    """The policy as ``(role, object, action)`` triples, lower case."""
    return sorted({(role, obj.lower(), act.lower())
                   for role, rules in POLICY.items() for objs, acts in rules for obj in objs for act in acts})


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def is_allowed(roles: Column, obj: Column, action: Column) -> Column:
    """True when some role grants ``action`` on ``obj``; false otherwise, nulls included."""
    keys = [f"{r}|{o}|{a}" for r, o, a in grants()]
    o, a = _norm(obj), _norm(action)

    def granted(role: Column) -> Column:
        r = _norm(role)
        return F.concat(r, F.lit("|"), o, F.lit("|"), a).isin(keys) | \
            F.concat(r, F.lit("|"), o, F.lit("|" + ANY_ACTION)).isin(keys)

    return F.coalesce(F.exists(roles, granted) & action.isNotNull() & obj.isNotNull(), F.lit(False))


def access_allowed() -> Column:
    """Whether the roles of a log row's account allow the access."""
    allowed = F.col("user_name").isNotNull() & is_allowed(F.col("role_names"), F.col("object_name"), F.col("action"))
    return F.coalesce(allowed, F.lit(False))


def label_accesses(log: DataFrame) -> DataFrame:
    """Each log row with ``allowed``; rows are not collapsed."""
    return log.select("event_id", "user_name", "object_name", "action", access_allowed().alias("allowed"))


def audit_access(log: DataFrame) -> DataFrame:
    """One labelled row per distinct event_id (redeliveries collapsed)."""
    return label_accesses(distinct_feed(log, "access_log"))


def denials_by_user(audited: DataFrame) -> DataFrame:
    """Per account as stored (null is one group): events and how many were denied."""
    return (audited.groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.when(F.col("allowed"), 0).otherwise(1)).cast("bigint").alias("denied")))


def review_user_roles(log: DataFrame) -> DataFrame:
    """Per account and role it held: the accesses made with it, those it allows, and those that only it allows.

    Withdrawing a role would deny exactly its ``needed`` accesses, so a role with none can go.
    Role names compare as in the audit; rows without an account are left out.
    """
    roles = F.array_distinct(F.filter(F.transform("role_names", _norm), lambda r: r != ""))
    allowing = F.filter("roles", lambda r: is_allowed(F.array(r), F.col("object_name"), F.col("action")))
    held = (distinct_feed(log, "access_log").where(F.col("user_name").isNotNull())
            .withColumn("roles", roles).withColumn("allowing", allowing)
            .select("user_name", "logged_at", "allowing", F.explode("roles").alias("role")))
    used = F.array_contains("allowing", F.col("role"))
    return held.groupBy("user_name", "role").agg(
        F.count("*").alias("held"), F.count_if(used).alias("used"), F.count_if(used & (F.size("allowing") == 1)).alias("needed"),
        F.max(F.when(used, F.col("logged_at"))).alias("last_used"))
