"""Jobs composed from operators; functions taking ``(spark, tables_dir)`` run a whole job."""
