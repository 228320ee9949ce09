"""Runnable jobs over a folder of shop tables."""
