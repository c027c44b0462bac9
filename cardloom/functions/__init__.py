"""Column expressions. All run in the JVM except user-supplied cleaners and accent folding."""
