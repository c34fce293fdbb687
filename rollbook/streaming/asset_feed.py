"""A change feed that links each asset version to its prior version."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollbook.functions.expressions import first_matching_label
from rollbook.operators.ordering import preceding_max, apply_sliced_window
from rollbook.operators.reshape import union_by_name
from rollbook.sources.inputs import VERSION_ORDER
from rollbook.sources.tables import Table
from rollbook.streaming.batches import CONTINUOUS_TRIGGER, Trigger
from rollbook.streaming.state import (
    nulls_first,
    collect_struct_tuples,
    start_stateful_updates,
    prereduce_to_latest,
)

_VERSION_COLUMNS = [*VERSION_ORDER, "deleted"]
# Timestamps are stored as epoch microseconds to avoid time zone conversion in pandas.
_VERSION_SCHEMA = "update_time bigint, version_id bigint, deleted boolean"
_NOTIFICATION_SCHEMA = (
    "version_id bigint, asset_name string, notice string, prior_version_id bigint"
)
# Versions with a null update time sort before all others.
_NULL_TIME_SENTINEL = -(2**63)


class AssetFeed:
    """Appends a notification for every incoming version: created, updated, deleted or stale.

    The prior version is the latest version of the same asset among those that arrived earlier. An incoming version
    is stale if its prior version is newer. The state store holds one row per asset: its latest version so far. Versions
    within a batch are compared outside the stateful operator, so a hot key can be spread across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.notices = Table(spark, f"{folder}/notices", _NOTIFICATION_SCHEMA)

    def start(
        self, versions_df: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        """Start the query on a stream of versions, which must arrive in ``received_at`` order."""

        def update_latest_version(
            key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            previous_state = [state.get] if state.exists else []
            state.update(
                max(
                    previous_state + collect_struct_tuples(pdf_iter, "version"),
                    key=nulls_first,
                )
            )
            if previous_state:
                yield pd.DataFrame(
                    [(*key, *previous_state[0])],
                    columns=["asset_name", *_VERSION_COLUMNS],
                    dtype=object,
                )

        versions_df = versions_df.withColumn(
            "update_time",
            F.coalesce(F.unix_micros("update_time"), F.lit(_NULL_TIME_SENTINEL)),
        )
        latest_df = prereduce_to_latest(
            versions_df.select("asset_name", *_VERSION_COLUMNS),
            ["asset_name"],
            VERSION_ORDER,
        )
        latest_df = latest_df.select(
            "asset_name", F.struct(*_VERSION_COLUMNS).alias("version")
        )
        previous_df = latest_df.groupBy("asset_name").applyInPandasWithState(
            update_latest_version,
            f"asset_name string, {_VERSION_SCHEMA}",
            _VERSION_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        # Earlier batches contribute one row per asset, which has a null received_at and therefore sorts first.
        combined_df = union_by_name(
            [
                previous_df,
                versions_df.select("asset_name", *_VERSION_COLUMNS, "received_at"),
            ]
        )
        return start_stateful_updates(combined_df, self._publish, self._folder, trigger)

    def _publish(self, batch_df: DataFrame, tag: str) -> None:
        version = F.struct(*_VERSION_COLUMNS)
        prior = F.col("prior")
        order_by = ["received_at", "version_id"]
        with_prior_df = apply_sliced_window(
            batch_df,
            ["asset_name"],
            order_by,
            from_files=True,
            prior=preceding_max(version),
        )
        conditions = {
            "stale": prior > version,
            "deleted": F.col("deleted"),
            "created": prior.isNull() | prior["deleted"],
        }
        notification_columns = {
            "notice": first_matching_label(conditions, "updated"),
            "prior_version_id": prior["version_id"],
        }
        self.notices.append(
            with_prior_df.where(F.col("received_at").isNotNull()).withColumns(
                notification_columns
            ),
            tag,
        )
