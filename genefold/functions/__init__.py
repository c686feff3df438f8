"""Column builders: scalar expressions and aggregate expressions that stay JVM-side."""
