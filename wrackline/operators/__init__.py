"""General-purpose DataFrame operators that stay distributed where Spark's built-in equivalents do not."""
