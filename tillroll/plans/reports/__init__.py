"""Descriptive reports on product demand, order timing and sales trends."""
