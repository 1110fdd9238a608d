"""Rating history reconstructed from the rating update feed."""
