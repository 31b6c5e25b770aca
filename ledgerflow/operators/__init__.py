"""DataFrame-to-DataFrame operators shared by batch and stream jobs."""
