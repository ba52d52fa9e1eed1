"""Runnable jobs: each reads a ledger folder and runs an operator or a
multi-step plan with default parameters taken from the data."""
