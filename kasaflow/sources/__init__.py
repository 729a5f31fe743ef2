"""Sources and sinks: Parquet tables, the workbook folder and JDBC databases."""
