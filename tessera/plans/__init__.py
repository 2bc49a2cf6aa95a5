"""The jobs' plans over DataFrames, the stored-table ETL, and DuckDB SQL stating what jobs return."""
