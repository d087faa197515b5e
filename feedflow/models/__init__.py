"""Models trained on labels and historical data from the feeds."""
