"""Column expressions shared by all jobs. All run inside the JVM."""
