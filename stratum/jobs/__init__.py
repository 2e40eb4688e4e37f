"""Table-level jobs: each takes a session and the root folder holding the
named input tables (``<root>/<name>.parquet``) and returns its result as a
DataFrame. Jobs that must write layer tables do so under a new folder in the
session's checkpoint root and return the table read back."""
