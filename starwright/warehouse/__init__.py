"""Build, validate, store and update the star schema warehouse."""
