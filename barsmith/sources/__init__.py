"""Readers, writers and stores: files, snapshots, keyed tables, databases and the data vendor."""
