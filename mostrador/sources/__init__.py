"""Declared schemas and readers for the retailer's tables, raw files, store log, stock files and deliveries."""
