"""Column expressions and SQL functions shared by features, segments and streams."""
