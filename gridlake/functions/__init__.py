"""Column expressions for timestamps, JSON and energy metrics. All run natively in the JVM."""
