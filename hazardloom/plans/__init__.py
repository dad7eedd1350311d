"""Query plan patterns that keep ordered and per-group operations parallel under heavy data skew."""
