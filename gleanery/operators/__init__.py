"""Harvest pipeline steps, implemented as DataFrame transformations."""
