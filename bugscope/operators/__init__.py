"""DataFrame -> DataFrame analytics over the typed bug table."""
