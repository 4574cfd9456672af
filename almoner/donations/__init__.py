"""Donation facts, income reports and their aggregates."""
