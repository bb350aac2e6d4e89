"""Column expressions shared by all jobs. All are evaluated natively in the JVM."""
