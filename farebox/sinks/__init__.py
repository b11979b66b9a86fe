"""Writers: catalog tables, partitioned lake folders, databases and message topics."""
from farebox.sinks.tables import (
    append_table,
    external_table,
    materialize,
    partitioned_by_day,
    publish_view,
    replace_table,
)

__all__ = [
    "append_table",
    "external_table",
    "materialize",
    "partitioned_by_day",
    "publish_view",
    "replace_table",
]
