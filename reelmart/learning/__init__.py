"""Models trained on reviews and rentals, for marketing and inventory planning."""
