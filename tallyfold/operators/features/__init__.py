"""Feature engineering: lookback statistics, feature matrix construction and preprocessing."""
