"""Risk models, fitted by data-parallel passes over blocks of rows, and their cross-validation."""
