"""Named jobs: each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns the result as a DataFrame (nothing is
collected).  ``data_dir`` holds one Parquet dataset per table."""
