"""Transformations shared by reports across subject areas."""
