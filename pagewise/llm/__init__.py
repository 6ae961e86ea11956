"""Preparation of text corpora for language-model training: scans, filters, de-duplication, encoding, archives."""
