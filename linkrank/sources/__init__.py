"""Readers for the inputs (link dumps, change feeds, job submissions,
results-bucket listings) and writers for ranks and run times."""
