"""DataFrame -> DataFrame building blocks over sessions and plan rows."""
