"""DataFrame transformations: parsing, detail candidates, and skew-safe building blocks."""
