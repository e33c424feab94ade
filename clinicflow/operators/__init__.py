"""DataFrame-to-DataFrame operators: checks, reports, booking, billing, access audit and table changes."""
