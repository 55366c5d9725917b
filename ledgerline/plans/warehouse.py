"""The warehouse layers over one folder of raw tables, built lazily.

``Warehouse(spark, folder, as_of)`` exposes every staging, core, dimension
and fact table as a DataFrame property. Nothing runs until an action; each
property is built once per instance, so a report that needs several layers
shares their plans (and Spark reuses identical exchanges within a query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import core, dimensions, facts, staging
from ledgerline.settings import as_datetime, prepare_session, written
from ledgerline.sources.tables import read_table

# Largest number of rows of a dimension that is sent to every task.
BROADCAST_ROWS = 100_000


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, as_of=None):
        self.spark = prepare_session(spark)
        self.folder = folder
        self.as_of = as_datetime(as_of)
        self.stored: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def share(self, *names: str) -> "Warehouse":
        """Write the named layers once, as Parquet in the shared folder, so that a
        job reading them many times does not recompute them.

        Unlike a checkpoint, later reads take only the columns they need, and large
        files are split over tasks.
        """
        for name in names:
            self.__dict__[name] = written(getattr(self, name))
            self.stored.add(name)
        return self

    # staging
    @cached_property
    def stg_transactions_batch(self) -> DataFrame:
        return staging.stg_transactions_batch(self.raw("raw_batch_tx"))

    @cached_property
    def stg_transactions_stream(self) -> DataFrame:
        return staging.stg_transactions_stream(self.raw("raw_stream_tx"))

    @cached_property
    def stg_transactions_unified(self) -> DataFrame:
        return staging.stg_transactions_unified(self.stg_transactions_batch,
                                                self.stg_transactions_stream)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw("raw_users"), self.as_of)

    # core
    @cached_property
    def int_transactions(self) -> DataFrame:
        return core.int_transactions(self.stg_transactions_unified, self.as_of)

    @cached_property
    def int_transactions_metrics(self) -> DataFrame:
        return core.int_transactions_metrics(self.int_transactions, self.as_of)

    @cached_property
    def user_snapshot_history(self) -> DataFrame:
        return dimensions.user_snapshot_history(self.raw("raw_users"))

    # dimensions
    @cached_property
    def dim_users_history(self) -> DataFrame:
        return dimensions.dim_users_history(self.user_snapshot_history, self.as_of)

    @cached_property
    def dim_users(self) -> DataFrame:
        return dimensions.dim_users(self.dim_users_history, self.as_of)

    @cached_property
    def dim_merchants(self) -> DataFrame:
        return dimensions.dim_merchants(self.stg_transactions_unified, self.as_of)

    @cached_property
    def dim_categories(self) -> DataFrame:
        return dimensions.dim_categories(self.stg_transactions_unified, self.as_of)

    @cached_property
    def dim_currencies(self) -> DataFrame:
        return dimensions.dim_currencies(self.stg_transactions_unified, self.as_of)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.spark, self.as_of)

    # facts
    def facts_with(self, *dimensions: str) -> DataFrame:
        """Core rows with natural values and the keys of the named dimensions side by side.

        The merchant, category and currency dimensions read the unified staging,
        as the core table does, but with different columns, so Spark cannot reuse
        one exchange for them. For these the staging is written once instead of
        reading and shuffling the raw tables again for each.
        """
        given = "int_transactions" in self.__dict__ or "stg_transactions_unified" in self.stored
        if {"merchant", "category", "currency"} & set(dimensions) and not given:
            self.share("stg_transactions_unified")
        tables = {"user": "dim_users", "merchant": "dim_merchants", "category": "dim_categories",
                  "currency": "dim_currencies", "date": "dim_dates"}
        return facts.attach_keys(self.int_transactions, {
            name: self._small(tables[name]) if name in ("category", "currency") else getattr(self, tables[name]) for name in dimensions})

    def _small(self, name: str) -> DataFrame:
        """A dimension to be sent to all tasks, if it is as small as expected.

        Most transactions have the same few currencies and categories, so a
        shuffle by them would put most rows into one task.
        """
        if name not in self.stored:
            self.share(name)
        table = getattr(self, name)
        return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table

    @cached_property
    def keyed_transactions(self) -> DataFrame:
        """Core rows with the keys of all dimensions."""
        return self.facts_with("user", "merchant", "category", "currency", "date")

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return facts.fct_transactions(self.keyed_transactions, self.as_of)

    @cached_property
    def fct_daily_transactions(self) -> DataFrame:
        return facts.fct_daily_transactions(self.int_transactions_metrics, self.dim_dates, self.as_of)

    @cached_property
    def fct_user_metrics(self) -> DataFrame:
        return facts.fct_user_metrics(self.int_transactions, self.dim_users, self.as_of)
