"""MLlib models trained on sales outcomes and registry data."""
