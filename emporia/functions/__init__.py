"""Column-level building blocks: validation rules and scalar helpers."""
