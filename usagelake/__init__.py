"""A bronze, silver and gold lakehouse for AI API usage data, built on PySpark."""

from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.spec import TableSpec

__all__ = ["Lakehouse", "TableSpec"]
