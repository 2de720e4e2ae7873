"""Column expressions used across the models; all evaluate inside Spark's codegen."""
