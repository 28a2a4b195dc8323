"""As-of join: match each event to the latest state of its key on or before the event date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def asof_join(
    events: DataFrame, states: DataFrame, key: str, date_col: str, num_tasks: int
) -> DataFrame:
    """Join each event to the latest row in ``states`` for its key on or before its date, with nulls if none exists.

    The inputs are unioned and the state is forward-filled, so events never fan out. Reduce both inputs to
    one row per key and date first, so that the number of dates bounds the size of a hot key.
    The sort runs in ``num_tasks`` tasks, and the result stays partitioned by ``key``.
    """
    state = struct(*states.drop(key, date_col).columns)
    timeline = events.unionByName(
        states.select(key, date_col, state.alias("_state")), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.repartition(num_tasks, key)
        .withColumn("_is_event", col("_state").isNull())
        .withColumn("_state", last("_state", ignorenulls=True).over(fill_window))
        .filter("_is_event")
        .select(*events.columns, "_state.*")
    )
