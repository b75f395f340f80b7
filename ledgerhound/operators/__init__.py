"""Monitoring rules and analyses, implemented as DataFrame transformations."""
