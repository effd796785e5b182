"""Readers and writers: media folders, staging CSV, the ledger, tables and the catalog."""
