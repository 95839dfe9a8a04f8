"""Column expressions that run in Spark's generated code and never trigger a job."""
