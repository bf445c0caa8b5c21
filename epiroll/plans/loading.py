"""Staged, restartable loads of the three feeds into a ``TableStore``.

A load offers source rows to a first-write-wins daily table, refreshes the
weekly rollup of what changed, and appends one ledger row per dataset.  The
ledger is the load state: the run count of a dataset and the number of daily
rows it had stored are read from it, never from the tables, so a retried load
replays exactly the same slice.

Staging (``trial_runs``, ``slice_size``): runs 1 to ``trial_runs`` of a
dataset each offer the ``slice_size`` source rows starting at the number of
rows already stored; the next run offers every row; later runs are skipped.
Without staging (``trial_runs=None``) every load offers all its rows, and those
already stored stay as they are.  A load counts as a run of a dataset if something
loadable was delivered for it, even without a usable row; rejects alone are no run.

A dataset is a label computed from the key columns of a table -- a literal
such as ``'weather'`` for one counter per feed, or ``location`` for one counter
per station -- so any number of datasets advance together in one set of jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiroll import settings
from epiroll.functions import monday_week_id
from epiroll.operators.keyed import insert_if_absent
from epiroll.operators.rollups import in_date_range, merge_temperature_sums, temperature_means, temperature_sums
from epiroll.plans import daily
from epiroll.session import written
from epiroll.sources import feeds
from epiroll.sources.store import LOAD_ID, MissingTablesError, TableStore

StepHook = Callable[[str, int], None]


@dataclass(frozen=True)
class LoadSpec:
    """How one feed is stored: daily table, key, source order and weekly rollup."""

    daily_table: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    values: tuple[str, ...]
    dataset_of: Callable[[DataFrame], Column]
    weekly_table: str | None = None
    refresh: Callable[[TableStore, int, int, DataFrame], Iterator[tuple[str, DataFrame]]] | None = None


def _refresh_weather(store: TableStore, committed: int, load_id: int, new_days: DataFrame):
    """Weekly means of the (location, week) groups that received new in-range days.

    Daily rows are insert-only, so a week's sums and counts only grow: the
    new days' sums are added to the stored sums of the weeks they touch, and
    the days already rolled up are never read again.
    """
    keys = ["location", "week_id"]
    sums = temperature_sums(in_date_range(new_days), ["location"], monday_week_id("date"))
    if store.visible_loads("weather_weekly_sums", committed):
        stored = store.read("weather_weekly_sums", upto=committed).join(sums.select(*keys), keys, "left_semi")
        sums = merge_temperature_sums(sums.unionByName(stored), keys)
    yield "weather_weekly_sums", sums
    yield "weather_weekly", temperature_means(store.partition("weather_weekly_sums", load_id), keys)


def _refresh_cases(store: TableStore, committed: int, load_id: int, new_days: DataFrame):
    """Weekly new cases of every series that received new days.

    A late day changes its own week and the week of the next observed day,
    which may lie in the next year, so each touched series is differenced
    again over its stored days (at most one row per calendar day).
    """
    days = new_days
    if store.visible_loads("cases_daily", committed):
        touched = new_days.select("series").distinct()
        days = store.read("cases_daily", upto=committed, include=load_id).join(touched, "series", "left_semi")
    yield "cases_weekly", daily.cases_weekly(days)


def weather_spec(dataset: str | None = "weather") -> LoadSpec:
    """Weather loads; ``dataset=None`` keeps one run counter per station."""
    label = (lambda df: F.lit(dataset)) if dataset else (lambda df: F.col("location"))
    return LoadSpec(
        "weather_daily", daily.WEATHER_KEY, feeds.WEATHER_ORDER, daily.WEATHER_VALUES, label,
        "weather_weekly", _refresh_weather,
    )


def cases_spec(dataset: str | None = "cases") -> LoadSpec:
    """Case loads; ``dataset=None`` keeps one run counter per series, named ``cases:<series>``."""
    label = (lambda df: F.lit(dataset)) if dataset else (lambda df: F.concat(F.lit("cases:"), "series"))
    return LoadSpec(
        "cases_daily", daily.CASES_KEY, feeds.CASE_ORDER, ("cases",), label,
        "cases_weekly", _refresh_cases,
    )


def ili_spec(dataset: str = "ili") -> LoadSpec:
    return LoadSpec(
        "ili_weekly", daily.ILI_KEY, feeds.ILI_ORDER, ("week_id", "num_ili"), lambda df: F.lit(dataset),
    )


def _ledger_state(store: TableStore, upto: int) -> DataFrame:
    ledger = store.read("load_ledger", upto=upto)
    return ledger.groupBy("dataset").agg(
        F.max("run_no").alias("runs"), F.max_by("rows_after", "run_no").alias("stored")
    )


def _offered(source: DataFrame, active: DataFrame, spec: LoadSpec, trial_runs: int | None, slice_size: int) -> DataFrame:
    """Source rows offered by this run of each active dataset."""
    if trial_runs is None:
        return source.filter(F.col("dataset").isNotNull())
    least, most = active.agg(F.min("runs"), F.max("runs")).first()
    full = source.join(active.filter(F.col("runs") == trial_runs).select("dataset"), "dataset", "left_semi")
    if least == trial_runs:
        return full
    # Trial slices only reach the first trial_runs * slice_size positions of a
    # dataset, so the numbering keeps just those; Spark applies the limit per
    # task before the shuffle, and a hot dataset never lands whole in one task.
    w = Window.partitionBy("dataset").orderBy(*spec.order)
    numbered = (
        source.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= trial_runs * slice_size)
        .withColumn("_n", F.col("_rn") - 1)
        .drop("_rn")
    )
    trial = numbered.join(active.filter(F.col("runs") < trial_runs).select("dataset", "stored"), "dataset")
    trial = trial.filter(F.col("_n").between(F.col("stored"), F.col("stored") + slice_size - 1))
    trial = trial.drop("_n", "stored")
    return trial if most is None or most < trial_runs else full.unionByName(trial)


def run_load(
    store: TableStore,
    spec: LoadSpec,
    source: DataFrame,
    trial_runs: int | None = None,
    slice_size: int = settings.SLICE_SIZE,
    on_step: StepHook | None = None,
    quarantine: dict[str, DataFrame] | None = None,
    tag: str | None = None,
    delivered: DataFrame | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """Run one load of ``source`` and return the ledger rows it appended.

    A load gets a number that none before it has used, not even a stopped one.
    One whose ``tag`` (say, a stream's micro-batch) has committed is not run again.
    ``on_step`` is called after each of the 'quarantine', 'daily', 'weekly',
    'ledger' and 'commit' writes.  ``quarantine`` maps reject tables to rows to record with the load.
    ``delivered`` (column ``dataset``) names the datasets that the load is a run of; by default those with source rows.
    ``one_per_key`` says that ``source`` holds every key once, so that a first load stores its rows as they are.
    """
    store.ensure_tables()
    committed = store.committed_load()
    ledger_cols = ["dataset", "run_no", "rows_before", "rows_after", "rows_added", "weekly_rows"]
    done = store.load_tagged(tag) if tag else None
    if done is not None:
        return store.partition("load_ledger", done).select(*ledger_cols)
    load_id = store.next_load()
    hook = on_step or (lambda step, n: None)
    tables = list(quarantine or {})

    for table, rows in (quarantine or {}).items():
        store.write(table, rows, load_id)
    hook("quarantine", load_id)

    src = source.withColumn("dataset", spec.dataset_of(source))
    datasets = (src if delivered is None else delivered).select("dataset").distinct()
    state = _ledger_state(store, committed)
    active = datasets.join(state, "dataset", "left").select(
        "dataset",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
    )
    if trial_runs is not None:
        # One row per dataset, which every step below asks for.
        active = written(active.filter(F.col("runs") <= trial_runs), "active-datasets")

    batch = _offered(src, active, spec, trial_runs, slice_size)
    months = None
    earlier = store.visible_loads(spec.daily_table, committed)
    if earlier:
        # Only the months the source touches can hold its keys; there are at
        # most a few dozen months in the calendar span, so the list is small.
        months = [r[0] for r in source.select(F.trunc("date", "MM")).distinct().collect()]
    if one_per_key and not earlier:
        new_rows = batch
    else:
        stored_days = store.read(spec.daily_table, upto=committed, months=months)
        new_rows = insert_if_absent(stored_days, batch, spec.keys, spec.order, spec.values)
    store.write(spec.daily_table, new_rows, load_id)
    hook("daily", load_id)

    new_part = store.partition(spec.daily_table, load_id)
    added = new_part.groupBy(spec.dataset_of(new_part).alias("dataset")).agg(F.count(F.lit(1)).alias("added"))

    weekly_counts = None
    if spec.weekly_table:
        for table, rows in spec.refresh(store, committed, load_id, new_part):
            store.write(table, rows, load_id)
            tables.append(table)
        hook("weekly", load_id)
        weekly = store.read(spec.weekly_table, upto=committed, include=load_id)
        weekly_counts = weekly.groupBy(spec.dataset_of(weekly).alias("dataset")).agg(
            F.count(F.lit(1)).alias("weekly")
        )

    report = active.join(added, "dataset", "left")
    if weekly_counts is not None:
        report = report.join(weekly_counts, "dataset", "left")
        weekly_rows = F.coalesce("weekly", F.lit(0)).cast("long")
    else:
        weekly_rows = F.lit(None).cast("long")
    added_rows = F.coalesce("added", F.lit(0)).cast("long")
    ledger_rows = report.select(
        "dataset",
        (F.col("runs") + 1).cast("int").alias("run_no"),
        F.col("stored").alias("rows_before"),
        (F.col("stored") + added_rows).alias("rows_after"),
        added_rows.alias("rows_added"),
        weekly_rows.alias("weekly_rows"),
    )
    store.write("load_ledger", ledger_rows, load_id)
    hook("ledger", load_id)
    tables += [spec.daily_table, "load_ledger"]
    store.commit(load_id, tables, tag=tag)
    hook("commit", load_id)
    return store.partition("load_ledger", load_id).select(*ledger_cols)


# ---------------------------------------------------------------- the three feeds


def load_weather(store: TableStore, weather_rows: DataFrame, trial_runs: int | None = None,
                 on_step: StepHook | None = None, per_station: bool = False, tag: str | None = None) -> DataFrame:
    """Load landed weather rows; returns the ledger rows of the load."""
    spec = weather_spec(None if per_station else "weather")
    return run_load(store, spec, feeds.read_weather(weather_rows), trial_runs, on_step=on_step, tag=tag)


def _case_batch(store: TableStore, read: DataFrame, tag: str | None) -> DataFrame:
    """What the documents deliver, from one parse: first row per series and day, one row per reject, one for empty documents.

    With a ``tag`` it is kept in the store, so that a stopped load doesn't read the documents again.
    """
    kind = F.when(F.col("reason").isNotNull(), F.col("doc_id")).alias("rejected_doc")
    first = read.groupBy("series", "date", kind, "no_row").agg(
        F.min(F.struct(*feeds.CASE_ORDER, "cases", "http_status", "reason")).alias("first"))
    batch = first.select("series", "date", "no_row", "first.*")
    return store.stored_delivery(batch, tag) if tag else written(batch, "case-batch")


def load_cases(store: TableStore, case_docs: DataFrame, trial_runs: int | None = None,
               on_step: StepHook | None = None, tag: str | None = None) -> DataFrame:
    """Load case documents, quarantining the ones that cannot be loaded.

    Every document is parsed once.  Trial runs count source rows, so they start from every entry and not from the first per day.
    """
    done = tag is not None and store.load_tagged(tag) is not None
    read = feeds.read_case_docs(case_docs).withColumn("no_row", F.col("pos").isNull())
    batch = read if done else written(read, "case-rows") if trial_runs is not None else _case_batch(store, read, tag)
    return run_load(
        store, cases_spec(), batch.filter(~F.col("no_row")), trial_runs, on_step=on_step, tag=tag,
        quarantine={"case_rejects": batch.filter(F.col("reason").isNotNull())},
        delivered=batch.filter(F.col("reason").isNull()).select(F.lit("cases").alias("dataset")).limit(1),
        one_per_key=trial_runs is None,
    )


def load_ili(store: TableStore, envelopes: DataFrame, region_codes: DataFrame, trial_runs: int | None = None,
             on_step: StepHook | None = None, tag: str | None = None) -> DataFrame:
    """Load successful ILI responses, reporting the others as rejects."""
    return run_load(
        store, ili_spec(), daily.ili_entries(envelopes, region_codes), trial_runs, on_step=on_step, tag=tag,
        quarantine={"ili_rejects": feeds.ili_feed_rejects(envelopes)},
        delivered=envelopes.filter(F.col("result") == 1).select(F.lit("ili").alias("dataset")).limit(1),
    )


def load_all(store: TableStore, weather_rows: DataFrame, case_docs: DataFrame, envelopes: DataFrame,
             region_codes: DataFrame, on_step: StepHook | None = None, delivery: str | None = None) -> DataFrame:
    """Create missing tables, load the three feeds in full and return the report rows of each dataset's runs.

    A dataset that fails does not stop the others; the failure is re-raised
    after the others ran.  ``delivery`` names what is being loaded: run again
    under the same name after a stop, datasets that were finished are skipped.
    """
    store.ensure_tables()
    tag = (lambda dataset: f"{delivery}:{dataset}") if delivery else (lambda dataset: None)
    failures = []
    for step in (
        lambda: load_weather(store, weather_rows, on_step=on_step, tag=tag("weather")),
        lambda: load_cases(store, case_docs, on_step=on_step, tag=tag("cases")),
        lambda: load_ili(store, envelopes, region_codes, on_step=on_step, tag=tag("ili")),
    ):
        try:
            step()
        except Exception as exc:  # the remaining feeds still load
            failures.append(exc)
    if failures:
        raise failures[0]
    ledger = store.read("load_ledger")
    return ledger.filter(F.col("dataset").isin("weather", "cases", "ili"))


def _staged_runs(store: TableStore, spec: LoadSpec, source: DataFrame, calls: int, trial_runs: int,
                 slice_size: int = settings.SLICE_SIZE) -> None:
    """Run ``calls`` staged loads of ``source``.

    Trial runs reach no further than the first ``trial_runs * slice_size`` rows
    of a dataset, so these are stored once, and the whole source is read only
    when a dataset is due for its full run.
    """
    order = Window.partitionBy("dataset").orderBy(*spec.order)
    first = written(
        source.withColumn("dataset", spec.dataset_of(source)).withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= trial_runs * slice_size).drop("dataset", "_rank"), "trial-rows")
    store.ensure_tables()
    for _ in range(calls):
        due = _ledger_state(store, store.committed_load()).filter(F.col("runs") == trial_runs)
        run_load(store, spec, first if due.isEmpty() else source, trial_runs, slice_size)


def staged_backfill(store: TableStore, weather_rows: DataFrame, calls: int = settings.TRIAL_RUNS + 1,
                    trial_runs: int = settings.TRIAL_RUNS) -> DataFrame:
    """Replay staged loading with one run counter per station and return the ledger."""
    _staged_runs(store, weather_spec(None), feeds.read_weather(weather_rows), calls, trial_runs)
    return store.read("load_ledger").withColumnRenamed("dataset", "location")


def staged_case_ili_backfill(store: TableStore, case_docs: DataFrame, envelopes: DataFrame, region_codes: DataFrame,
                             calls: int = settings.TRIAL_RUNS + 1, trial_runs: int = settings.TRIAL_RUNS) -> DataFrame:
    """Replay staged loading of cases, with one run counter per series, and of ILI, with one for all regions.

    Returns the ledger with ``feed`` and ``dataset`` (the series, or 'ili').
    The parsed documents are stored once, as every full run needs them.
    """
    cases = written(feeds.read_case_feed(case_docs), "case-rows")
    _staged_runs(store, cases_spec(None), cases, calls, trial_runs)
    _staged_runs(store, ili_spec(), daily.ili_entries(envelopes, region_codes), calls, trial_runs)
    of_cases = F.col("dataset").startswith("cases:")
    return store.read("load_ledger").select(
        F.when(of_cases, "cases").otherwise("ili").alias("feed"),
        F.when(of_cases, F.substring("dataset", len("cases:") + 1, 1 << 30)).otherwise(F.col("dataset")).alias("dataset"),
        "run_no", "rows_before", "rows_after", "rows_added", "weekly_rows",
    )


def audit_tables(store: TableStore, required=settings.REPORT_TABLES) -> DataFrame:
    """One row per required table with its row count; raises naming every missing table."""
    missing = [t for t in required if not store.exists(t)]
    if missing:
        raise MissingTablesError(missing)
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.lit(True).alias("present"), "row_count"
        )
        for t in required
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_row_counts(store: TableStore) -> DataFrame:
    """Stored rows per series key in each daily and weekly table."""
    tables = (
        ("weather_daily", "location"),
        ("weather_weekly", "location"),
        ("cases_daily", "series"),
        ("cases_weekly", "series"),
        ("ili_weekly", "region_key"),
    )
    out = None
    for table, key in tables:
        counts = store.read(table).groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        counts = counts.select(F.lit(table).alias("table_name"), "key_value", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out
