"""Schema-checked readers and writers."""
