"""End-to-end jobs.  Each takes ``(spark, base_dir)``, reads the landed tables under
``base_dir`` and returns a DataFrame; most have a DuckDB statement beside them that states
the same result."""
