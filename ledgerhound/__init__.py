"""Anti-money-laundering analytics for large ledgers of bank transfers, built on PySpark."""

__version__ = "0.1.0"
