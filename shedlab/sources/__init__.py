"""Readers of the order store, dump text and uploaded sheets."""
