"""Readers for CSV deliveries and for the stored register."""
