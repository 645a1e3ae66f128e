"""Readers for the stored racing tables, saved API pages and CSV dimension files."""
