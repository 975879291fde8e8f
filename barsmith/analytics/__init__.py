"""Research datasets derived from quotes, bars and fundamentals."""
