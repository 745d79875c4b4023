"""Warehouse catalog and the ride-booking pipeline built on the operators."""
