"""Sales business rules, the daily report, and the full and incremental jobs that build it."""
