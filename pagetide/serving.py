"""Read-only serving layer for the eight standard queries and the spot checks on the warehouse tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.times import report_range
from pagetide.operators import activity, lookups, reports
from pagetide.sources import files
from pagetide.sources.warehouse import Warehouse


class Answers:
    """Query interface for the warehouse at ``root``. For bulk key lookups, use ``operators.lookups``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not files.exists(spark, root):
            raise FileNotFoundError(f"There is no warehouse at {root}.")
        self.spark = spark
        self.warehouse = Warehouse(spark, root)

    def domain_stats(self, as_of: datetime) -> DataFrame:
        """Return page counts per domain for each of the six report hours."""
        return reports.domain_stats_report(
            self._report_hours("domain_stats", as_of), as_of
        )

    def bot_stats(self, as_of: datetime) -> DataFrame:
        """Return bot-created page counts per domain for each of the six report hours."""
        return reports.bot_stats_report(self._report_hours("bot_stats", as_of), as_of)

    def top_users(self, as_of: datetime) -> DataFrame:
        """Return the top page creators and their page titles for each of the six report hours."""
        return reports.top_users_report(self._report_hours("top_users", as_of), as_of)

    def hourly_reports(self, as_of: datetime) -> DataFrame:
        """Join the three reports by hour as the columns ``domain_stats``, ``bot_stats`` and ``top_users``."""
        join_keys = ["time_start", "time_end"]
        return (
            self.domain_stats(as_of)
            .toDF(*join_keys, "domain_stats")
            .join(self.bot_stats(as_of).toDF(*join_keys, "bot_stats"), join_keys)
            .join(self.top_users(as_of).toDF(*join_keys, "top_users"), join_keys)
            .orderBy("time_start")
        )

    def domains(self) -> DataFrame:
        """Return every domain on which a page was created."""
        return lookups.list_domains(self.warehouse["domains_created"].read())

    def user_pages(self, user_id: int) -> DataFrame:
        """Return the pages created by a user."""
        pages, _ = self._one_key("pages_by_user", "user_id", user_id)
        return lookups.list_user_pages(pages)

    def domain_count(self, domain: str) -> DataFrame:
        """Return the all-time page count for a domain."""
        return lookups.lookup_domain_count(
            *self._one_key("domain_page_counts", "domain", domain)
        )

    def page(self, page_id: int) -> DataFrame:
        """Look up a page by ID, returning a not-found row if there is no match."""
        return lookups.lookup_page(*self._one_key("pages_by_id", "page_id", page_id))

    def user_activity(self, start_date: date, end_date: date) -> DataFrame:
        """Return every user active in the date range, with their latest name and page count."""
        daily_counts = self.warehouse["user_page_counts_by_date"].read(
            start_date, end_date
        )
        return activity.user_activity_report(
            daily_counts, self.warehouse["users"].read(), start_date, end_date
        )

    def latest_events(self, rows: int = 10) -> DataFrame:
        """Return the latest ``rows`` events, widening the scan to older date partitions only as needed."""
        event_log, num_days = self.warehouse["event_log"], 1
        parts = event_log.parts()
        dates = sorted(
            {part.partition for part in parts},
            key=lambda day: (len(day), day),
            reverse=True,
        )
        while True:
            events = event_log.scan(
                [part for part in parts if part.partition in dates[:num_days]]
            )
            if num_days >= len(dates) or events.limit(rows).count() == rows:
                return lookups.latest_events(events.drop("event_date"), rows)
            num_days *= 2

    def preview(self, table_name: str, rows: int = 5) -> DataFrame:
        """Return the first rows, in key order, of one of the six keyed tables."""
        df = self.warehouse[table_name].read().drop("seq")
        return lookups.preview_table(df, df.columns, rows)

    def spot_check(self) -> DataFrame:
        """Union the latest events with page and domain previews, each tagged with ``table_name`` and ranked from 1."""
        samples = {
            "event_log": (self.latest_events(), [F.desc("created_at"), F.desc("seq")])
        }
        for table_name, key_col in [
            ("pages_by_id", "page_id"),
            ("domains_created", "domain"),
        ]:
            samples[table_name] = self.preview(table_name).withColumnRenamed(
                "dt", "created_at"
            ), [key_col]
        ranked_dfs = (
            df.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(Window.orderBy(sort_cols)).alias("row_rank"),
                "*",
            )
            for name, (df, sort_cols) in samples.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), ranked_dfs
        )

    def _report_hours(self, table_name: str, as_of: datetime) -> DataFrame:
        return self.warehouse.read_hours(table_name, report_range(as_of))

    def _one_key(
        self, table_name: str, key_col: str, value: int | str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows for one key and a one-row lookup request, using bucket pruning and predicate pushdown."""
        table = self.warehouse[table_name]
        key_literal = F.lit(value).cast(table.schema[key_col].dataType)
        request_df = self.spark.range(1, numPartitions=1).select(
            key_literal.alias(key_col)
        )
        df = (
            table.read_beside(request_df)
            if table.layout.partition_key
            else table.read()
        )
        return df.where(F.col(key_col) == key_literal), request_df
