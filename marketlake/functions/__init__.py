"""Column expressions shared by the jobs (JVM-side, no Python on the data path)."""
