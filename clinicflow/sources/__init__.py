"""Readers for the clinic tables and request feeds, always with their fixed schemas."""

from clinicflow.sources.tables import (ClinicTables, coerce_to_layout, distinct_feed, read_clinic, read_feed,
                                       read_table, read_text_export)

__all__ = ["ClinicTables", "coerce_to_layout", "distinct_feed", "read_clinic", "read_feed", "read_table",
           "read_text_export"]
