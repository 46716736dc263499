"""Runnable jobs over a folder of input tables, one per report or table the engine produces."""
