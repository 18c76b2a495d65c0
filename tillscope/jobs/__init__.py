"""Six-stage batch job that loads five raw CSV files into the dashboard database."""
