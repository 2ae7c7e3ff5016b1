"""Film catalogue preparation and chart tables."""
