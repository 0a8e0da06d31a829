"""Writers for published tables."""
