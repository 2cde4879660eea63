"""Reading and writing: input schemas, business CSV files and stored tables."""
