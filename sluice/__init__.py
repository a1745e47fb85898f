"""sluice: batch ETL and analytics jobs for sensor readings, document
collections and landed JSON/XML files, written as Spark DataFrame plans."""

__version__ = "0.1.0"
