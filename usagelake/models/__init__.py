"""DataFrame transformations that define the usage tables."""
