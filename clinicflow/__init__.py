"""clinicflow: appointment scheduling and insurance billing jobs on Spark.

The package turns a clinic's raw exports and request feeds into validated
tables, batch and streaming booking and billing runs with a reason code for
every rejected request, invoice roll-ups, agenda and revenue reports, and an
access-log audit against the clinic's role policy.  Everything is expressed
with the DataFrame, SQL and Structured Streaming APIs.
"""

AS_OF = "2026-03-25 12:00:00"
"""Default reference instant of the jobs; every rule that reads the clock takes it as a parameter."""
