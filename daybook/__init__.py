"""A Spark payment warehouse with daily ETL from source to landing files, staging and a mart."""
