"""DataFrame transformations that turn event logs into features and labels."""
