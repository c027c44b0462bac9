"""Previous and next snapshot date lookups that skip missing days."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast


def with_neighbour_days(rows: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add each snapshot's ``previous_date`` and ``next_date`` from the sorted ``days``.

    ``previous_date`` is null on the first day and ``next_date`` on the last. The broadcast
    calendar table has one row per day.
    """
    columns = {
        "snapshot_date": days,
        "previous_date": [None, *days][:-1],
        "next_date": [*days, None][1:],
    }
    calendar = pa.table(
        {name: pa.array(dates, pa.date32()) for name, dates in columns.items()}
    )
    return rows.join(
        broadcast(rows.sparkSession.createDataFrame(calendar)), "snapshot_date"
    )
