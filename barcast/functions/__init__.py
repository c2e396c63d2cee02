"""Native column expressions. They trigger no Spark jobs and are evaluated in the JVM."""
