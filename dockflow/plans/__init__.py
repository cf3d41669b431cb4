"""The jobs.  Each query function takes ``(spark, base, ...)`` where ``base``
is the folder holding the stored tables, and returns a DataFrame; write
steps live next to them as ``run_*`` / ``write_*`` functions."""
