"""Column expressions: text, dates, enums and sets, all native Spark expressions."""

from relspark.functions import columns

__all__ = ["columns"]
