"""The raw layer: table definitions and readers."""
