"""Jobs over a folder of stored tables, each with a plain-SQL statement of its result."""
