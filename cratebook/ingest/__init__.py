"""Jobs that load inbound and raw data into typed, current-state tables."""
