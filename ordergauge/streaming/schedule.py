"""Schedule for the daily run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.times import as_column, date_of, start_of_day
from ordergauge.operators.frames import create_single_row_df


@dataclass(frozen=True)
class Schedule:
    """A daily schedule at ``hour`` in ``zone``. All timestamps in the data are local to that zone."""

    hour: int = 6
    zone: str = "America/Sao_Paulo"

    def run_on(self, run_date: Column) -> Column:
        return start_of_day(run_date) + F.make_dt_interval(hours=F.lit(self.hour))

    def run_taking(self, timestamp: Column | str) -> Column:
        """Return the first scheduled time at or after ``timestamp``."""
        is_after_daily_run = as_column(timestamp) > self.run_on(date_of(timestamp))
        return self.run_on(
            F.date_add(date_of(timestamp), is_after_daily_run.cast("int"))
        )

    def runs_spanning(self, df: DataFrame) -> DataFrame:
        """Return one run per day from the earliest to the latest ``scheduled_time`` date, inclusive."""
        run_date = date_of("scheduled_time")
        dates = df.agg(
            F.explode(F.sequence(F.min(run_date), F.max(run_date))).alias("day")
        )
        return dates.select(self.run_on(F.col("day")).alias("scheduled_time"))

    def run_before(self, instant: Column) -> Column:
        """Return the last scheduled time at or before ``instant``, regardless of session time zone."""
        since_epoch = F.make_dt_interval(secs=F.unix_seconds(instant))
        local_time = self.from_utc(
            F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
        )
        return self.run_on(
            date_of(local_time - F.make_dt_interval(hours=F.lit(self.hour)))
        )

    def latest_run(self, spark: SparkSession) -> datetime:
        """Return the most recent scheduled time at or before the current time."""
        return (
            create_single_row_df(spark, run=self.run_before(F.current_timestamp()))
            .first()
            .run
        )

    def in_utc(self, timestamp: Column | str) -> Column:
        return F.convert_timezone(F.lit(self.zone), F.lit("UTC"), as_column(timestamp))

    def from_utc(self, timestamp: Column | str) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(self.zone), as_column(timestamp))


DAILY_SCHEDULE = Schedule()
