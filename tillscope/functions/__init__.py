"""Column expressions composed of Spark built-in functions. Undefined results evaluate to null."""
