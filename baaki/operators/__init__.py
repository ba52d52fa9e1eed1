"""DataFrame operators of the receivables engine.

Every operator takes DataFrames and plain parameters and returns a lazy
DataFrame; none collects ledger rows to the driver.
"""
