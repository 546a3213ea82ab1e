"""Sketches and fitted models built on the sales fact table."""
