"""Readers and writers of the bug export, uploads, calendar and requests."""
