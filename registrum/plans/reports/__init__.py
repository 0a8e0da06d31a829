"""Listings and statistics on the cleaned register."""
