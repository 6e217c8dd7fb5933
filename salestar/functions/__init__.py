"""Column expressions for cleaning raw text and deriving calendar attributes."""
