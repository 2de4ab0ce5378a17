"""Jobs that write reports, publish them as tables and refresh them incrementally."""
