"""Sources: source catalogs, JDBC and Spark-catalog databases, staged files."""
