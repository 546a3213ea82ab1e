"""Business reports and dashboard datasets."""
