"""Train and save winner prediction models from the feature table."""
