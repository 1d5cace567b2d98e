"""Column expressions shared by all jobs. They are built from Spark functions and run in the JVM."""
