"""Table sources and sinks: file extracts, a JDBC database and the data lake layers."""
