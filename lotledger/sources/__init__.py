"""Readers and writers of ledgers, price tables, market trades and bars."""
