"""Column expressions: built-in Spark SQL functions only, so every feature
stays inside whole-stage code generation and runs on the JVM."""
