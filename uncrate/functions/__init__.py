"""Column expressions for paths, header documents, CSV lines and transactions."""
