"""Table schemas, readers, writers and the shared scratch space."""
