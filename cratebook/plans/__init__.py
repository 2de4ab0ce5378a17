"""Query plans for the five reports and their drill-downs. Nothing here writes to a data mart."""
