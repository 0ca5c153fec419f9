"""End-to-end pipelines that combine the archive, the models and the current season."""
