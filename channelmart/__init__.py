"""A Spark warehouse for the posts and photos of shop channels on a messaging service."""

__version__ = "0.1.0"
