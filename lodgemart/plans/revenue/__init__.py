"""Revenue and demand metrics by host, location and period, plus the booking fact table."""
