"""Column expressions: everything here builds on built-in Spark functions and stays in codegen."""
