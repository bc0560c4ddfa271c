"""Top-k business recommendations and request handling."""
