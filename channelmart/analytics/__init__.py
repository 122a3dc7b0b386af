"""Analyses of posts, fetches and images that go beyond the four standard reports."""
