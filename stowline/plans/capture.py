"""Jobs that continue one mirror over several capture runs, and repair it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.operators import cdc
from stowline.operators.asof import value_at_or_before
from stowline.plans.cdc import cdc_record_versions, next_version
from stowline.session import work_folder
from stowline.sources.tables import read_table
from stowline.streaming import capture, jobs

CAPTURE_RUNS = ("todo_capture_1", "todo_capture_2", "todo_capture_3", "todo_capture_4")


def mirror_runs(spark: SparkSession, base_dir: str, root: str) -> capture.CapturedTable:
    """The mirror and history under ``root`` after every capture run, each
    reading only what it received."""
    table = capture.CapturedTable(spark, root)
    for run, name in enumerate(CAPTURE_RUNS, 1):
        table.apply(run, read_table(spark, base_dir, name))
    return table


def mirror_changes_per_run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """For each capture run, the mirror rows that it added or replaced, for jobs
    that follow the mirror without reading it whole."""
    table = mirror_runs(spark, base_dir, root or work_folder(spark, "mirror_changes_per_run"))
    changed = None
    for run in range(1, len(CAPTURE_RUNS) + 1):
        rows = table.changed_by(run)
        changed = rows if changed is None else changed.unionByName(rows, allowMissingColumns=True)
    columns = cdc.mirror_columns(table.layout.read())
    return changed.select(F.col("__run").alias("run"), *columns, "previous_lsn")


def repair_mirror_after_gap(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The mirror of a log that lacks a stretch, repaired from a re-read of its
    table; the repair is the mirror's next version, so later runs go on from it."""
    table = mirror_runs(spark, base_dir, root or work_folder(spark, "repair_mirror_after_gap"))
    mirror, reread = table.mirror.read(), read_table(spark, base_dir, "todo_reread")
    ids = mirror.select(F.col("id").alias("key")).union(reread.select("id")).distinct()
    starts = read_table(spark, base_dir, "todo_reread_ranges").select(
        F.col("first_id").alias("key"), F.col("low_lsn").alias("value")
    )
    marks = value_at_or_before(ids, starts).select(F.col("key").alias("id"), F.col("value").alias("mark"))
    version = next_version(table.mirror)
    table.mirror.commit(capture.repair_from_reread(mirror, reread, marks, table.layout.read(), version), version)
    return table.mirror.read().select("id", *cdc.LEADING_COLUMNS[1:], "priority", "__op", "__deleted", "__lsn")


def cdc_stream_upsert(spark: SparkSession, base_dir: str, max_files: int | None = None, root: str | None = None) -> DataFrame:
    """The mirror maintained from the change stream.  Every micro-batch writes
    only the keys that it changed; a run with the same ``root`` goes on where the
    last one ended."""
    root = root or work_folder(spark, "cdc_stream_upsert")
    changes = jobs.stored_table_stream(spark, base_dir, "todo_changes", max_files)
    capture.upsert_changes(changes, root, f"{root}/checkpoint", jobs.AVAILABLE_NOW).awaitTermination()
    return capture.read_upserts(spark, root)


def daily_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every day, how many records existed at its end, fell due on it, and
    were past due.

    A version adds one to each count on the day from which it counts and takes it
    back on the day after the last.  Those steps are summed per day, and a running
    total over the days gives the counts, so no version is repeated per day."""

    def day(ms: Column | str) -> Column:
        return F.to_date(F.timestamp_millis(ms))

    versions = cdc_record_versions(spark, base_dir).select(
        day("valid_from_ms").alias("first"), day("valid_to_ms").alias("end"), "due"
    )
    lasting = versions.where("end is null or end > first")
    late_from = F.greatest("first", F.date_add("due", 1))
    steps = F.array(
        _step(F.col("first"), live=1),
        _step(F.col("end"), live=-1),
        _step(F.when((F.col("due") >= F.col("first")) & (F.col("end").isNull() | (F.col("due") < F.col("end"))), F.col("due")), due=1),
        *(
            _step(F.when(F.col("due").isNotNull() & (F.col("end").isNull() | (late_from < F.col("end"))), at), late=by)
            for at, by in ((late_from, 1), (F.col("end"), -1))
        ),
    )
    changed = read_table(spark, base_dir, "todo_changes")
    times = cdc.change_rows(changed, cdc.with_declared(None)).agg(
        day(F.min("__source_ts_ms")).alias("a"), day(F.max("__source_ts_ms")).alias("b")
    )
    days = times.where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    zero = F.lit(0).cast("bigint")
    by_day = (
        lasting.select(F.inline(steps))
        .where("day is not null")
        .unionByName(days.select("day", *(zero.alias(c) for c in ("live", "due", "late")), F.lit(True).alias("listed")))
        .groupBy("day")
        .agg(*(F.sum(c).alias(c) for c in ("live", "due", "late")), F.bool_or("listed").alias("listed"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return by_day.select(
        "day", F.sum("live").over(so_far).alias("live"), F.col("due").alias("due_today"), F.sum("late").over(so_far).alias("past_due"), "listed"
    ).where("listed").drop("listed")


def _step(day: Column, live: int = 0, due: int = 0, late: int = 0) -> Column:
    counts = {"live": live, "due": due, "late": late}
    return F.struct(
        day.alias("day"), *(F.lit(n).cast("bigint").alias(c) for c, n in counts.items()), F.lit(False).alias("listed")
    )
