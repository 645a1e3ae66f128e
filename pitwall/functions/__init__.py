"""Column functions: native Spark expressions for the racing data's text formats."""
