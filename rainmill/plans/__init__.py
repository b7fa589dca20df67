"""Whole jobs.  Each takes (spark, base_dir, ...) where base_dir holds the
stored tables as <name>.parquet, and returns the job's result DataFrame.
Jobs that also write tables take an optional ``out_dir``; without one they
write to a fresh folder under the session's shared working folder."""
