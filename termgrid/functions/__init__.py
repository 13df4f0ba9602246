"""Column expressions. All of them use Spark built-in functions and run in the JVM."""
