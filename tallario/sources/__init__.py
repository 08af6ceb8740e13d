"""Reading deliveries and publishing tables."""
