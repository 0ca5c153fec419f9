"""Historical race archive: cleaning, feature engineering, reports and incremental updates."""
