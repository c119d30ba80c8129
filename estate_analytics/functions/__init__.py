"""Column expressions shared by sources and reports. All of them run inside the JVM."""
