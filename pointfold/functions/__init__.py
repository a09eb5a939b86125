"""Column expressions over vectors and text, and their numpy counterparts for use inside tasks."""
