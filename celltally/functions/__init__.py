"""Column expressions for file names, CSV lines and measures, all evaluated inside the JVM."""
