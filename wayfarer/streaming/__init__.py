"""Jobs over requests that keep arriving."""
