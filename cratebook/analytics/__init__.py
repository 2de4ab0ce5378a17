"""Sales, customer, logistics and sourcing analyses."""
