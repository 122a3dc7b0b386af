"""Models trained on the posts, each with a way to evaluate it on held-out data."""
