"""Statistical models of tools, machines and sensor readings, fitted on the full dataset with Spark."""
