"""baaki: accounts-receivable analytics as Spark jobs.

Credit sales are validated, taxed and rolled into numbered monthly bills;
balances are tracked against credit limits; overdue and over-limit customers
get reminders; payment behaviour is profiled; ledgers are exported. Every job
works on a whole customer base at once, as DataFrame or Structured Streaming
plans over Parquet tables.
"""

from baaki.config import Config

__all__ = ["Config"]
