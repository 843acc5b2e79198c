"""The seven-step audit and its data profiles. Columns are discovered at run time, so any schema is supported."""
