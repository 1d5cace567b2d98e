"""Table sinks for the Spark catalog and relational databases."""
