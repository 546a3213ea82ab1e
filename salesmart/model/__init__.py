"""Reporting model for the star schema: calendar, dimensions, slicers and access control."""
