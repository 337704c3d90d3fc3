"""Readers and writers for the borrower, example and contact-log tables."""
