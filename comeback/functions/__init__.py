"""SQL aggregate expressions for features, and small numeric helpers."""
