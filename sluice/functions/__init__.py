"""Column expressions: tokenisers, renderers, parsers and checks that stay inside the JVM."""
