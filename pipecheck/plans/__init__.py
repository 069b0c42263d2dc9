"""Named jobs: each takes ``(spark, data_dir)``, reads the raw tables from ``data_dir``
and returns its result as a DataFrame. Jobs that write tables write them under a new
run folder in the shared checkpoint location and return the table read back."""
