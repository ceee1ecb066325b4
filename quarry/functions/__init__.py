"""Column expressions. Everything here compiles to JVM expressions inside whole-stage codegen;
no function in this package runs Python per row."""
