"""Column expressions shared by every job.  All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""
