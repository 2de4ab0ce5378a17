"""Output sinks: overwritten folders, catalog tables and micro-batch tables."""
