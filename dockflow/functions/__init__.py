"""Column expressions used across the jobs.  All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""
