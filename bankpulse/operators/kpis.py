"""Daily (or any fixed-bucket) KPI reports: count, exact total and mean amount.

Every report groups enriched transactions with a non-null event time by its
entity columns and the UTC bucket of the event time.  Aggregation is partial
per task before the shuffle, so a hot entity (one account with a third of all
records) reaches the final stage as one row per task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions import timecols as tc
from bankpulse.functions.measures import finish_measures, kpi_measures, partial_measures, total_amount
from bankpulse.schemas import GRAINS, UNIFIED_REPORT_COLUMNS, Grain

TS = "transaction_timestamp"
AMOUNT = "transaction_amount"


def timed(enriched: DataFrame) -> DataFrame:
    """Rows with an event time; a null time has no window and leaves every report."""
    return enriched.where(F.col(TS).isNotNull())


def report_tail(bucket: Column, micros: int = tc.MICROS_PER_DAY) -> list[Column]:
    """time_window, the measures and the printed bounds, in report order."""
    if micros == tc.MICROS_PER_DAY:
        start, end = tc.day_start_text(bucket), tc.day_end_text(bucket)
    else:
        start, end = tc.bucket_start_text(bucket, micros), tc.bucket_end_text(bucket, micros)
    return [
        tc.window_label(start, end).alias("time_window"),
        F.col("total_transactions"),
        F.col("total_amount"),
        F.col("avg_transaction_amount"),
        start.alias("start_time"),
        end.alias("end_time"),
    ]


def bucketed_kpis(enriched: DataFrame, group_columns: list[str], micros: int) -> DataFrame:
    """KPIs per ``group_columns`` and UTC bucket of ``micros`` length."""
    bucket = tc.bucket_number(F.col(TS), micros).alias("_bucket")
    agg = (
        timed(enriched)
        .select(*group_columns, bucket, AMOUNT)
        .groupBy(*group_columns, "_bucket")
        .agg(*kpi_measures(F.col(AMOUNT)))
    )
    return agg.select(*group_columns, *report_tail(F.col("_bucket"), micros))


def daily_kpis(enriched: DataFrame, grain: Grain) -> DataFrame:
    """One grain's daily report (account, branch, channel or customer)."""
    return bucketed_kpis(enriched, grain.group_columns, tc.MICROS_PER_DAY)


def hourly_kpis(enriched: DataFrame, grain: Grain) -> DataFrame:
    """One grain's report over one-hour UTC windows."""
    return bucketed_kpis(enriched, grain.group_columns, tc.MICROS_PER_HOUR)


def daily_totals(enriched: DataFrame) -> DataFrame:
    """Bank-wide daily figures: the report with no entity columns."""
    return bucketed_kpis(enriched, [], tc.MICROS_PER_DAY)


def _grain_flags(grains: tuple[Grain, ...]) -> list[Column]:
    return [F.grouping(g.id_column).alias(f"_g_{g.report}") for g in grains]


def _tag(grains: tuple[Grain, ...]) -> tuple[Column, Column, Column, Column]:
    """report, entity_id, attribute_1, attribute_2 of a grouping-sets row."""
    report = entity = a1 = a2 = None
    for g in grains:
        is_g = F.col(f"_g_{g.report}") == 0
        attrs = list(g.attributes) + [None, None]
        values = (
            F.lit(g.report),
            F.col(g.id_column).cast("bigint"),
            F.col(attrs[0]) if attrs[0] else F.lit(None).cast("string"),
            F.col(attrs[1]) if attrs[1] else F.lit(None).cast("string"),
        )
        if report is None:
            report, entity, a1, a2 = (F.when(is_g, v) for v in values)
        else:
            report, entity, a1, a2 = (
                prev.when(is_g, v) for prev, v in zip((report, entity, a1, a2), values)
            )
    return report, entity, a1, a2


TOTAL_REPORT = "total"


def grouping_sets_parts(enriched: DataFrame, grains: tuple[Grain, ...] = GRAINS,
                        with_total: bool = False, micros: int = tc.MICROS_PER_DAY,
                        values: Mapping[str, Column] | None = None, more: Sequence[Column] = ()) -> DataFrame:
    """Additive KPI parts of all grains in one pass, tagged by report.

    One ``GROUPING SETS`` aggregate (an Expand feeding a single partial
    aggregation): the enriched rows are produced once and each report keeps its
    own groups; ``grouping()`` tells the sets apart even when attribute texts
    are null.  Output columns: report, entity_id, attribute_1, attribute_2,
    _bucket, n_rows, sum_amount, other_amount, n_amounts.  ``with_total`` adds a bank-wide
    set per bucket, tagged ``total``.  Buckets are UTC days unless ``micros``
    gives another width.  ``more`` are further named aggregates, which follow the
    parts; they may use the amount and the row values named in ``values``.
    """
    cols = []
    for g in grains:
        for c in g.group_columns:
            if c not in cols:
                cols.append(c)
    bucket = tc.bucket_number(F.col(TS), micros).alias("_bucket")
    base = timed(enriched).select(*cols, bucket, AMOUNT, *(value.alias(name) for name, value in (values or {}).items()))
    sets = [[*g.group_columns, "_bucket"] for g in grains]
    if with_total:
        sets.append(["_bucket"])
    agg = base.groupingSets(sets, *cols, "_bucket").agg(
        *partial_measures(F.col(AMOUNT)), *_grain_flags(grains), *more
    )
    named = agg.columns[len(agg.columns) - len(more):] if more else []
    report, entity, a1, a2 = _tag(grains)
    if with_total:
        report = report.otherwise(F.lit(TOTAL_REPORT))
    return agg.select(
        report.alias("report"), entity.alias("entity_id"), a1.alias("attribute_1"),
        a2.alias("attribute_2"), "_bucket", "n_rows", "sum_amount", "other_amount", "n_amounts", *named,
    )


def restatements(enriched: DataFrame, grains: tuple[Grain, ...] = GRAINS) -> DataFrame:
    """Report rows whose day had closed before all of its records arrived: figures at its end and final ones.

    Rows need the broker's ``timestamp``.  Both sets of figures come from one aggregation.
    """
    in_time = F.unix_micros("timestamp") < (tc.day_number(F.col(TS)) + 1) * F.lit(tc.MICROS_PER_DAY)
    published = F.coalesce(F.col("_in_time"), F.lit(False))
    parts = grouping_sets_parts(
        enriched, grains, values={"_in_time": in_time, "_arrival": F.col("timestamp")},
        more=[F.count_if(published).alias("published_transactions"),
              total_amount(F.when(published, F.col(AMOUNT))).alias("published_amount"),
              F.max("_arrival").alias("last_arrival")])
    changed = parts.where(F.col("n_rows") != F.col("published_transactions"))
    total, amount, _ = finish_measures(*(F.col(name) for name in ("n_rows", "sum_amount", "other_amount", "n_amounts")))
    return changed.select(
        "report", "entity_id", "attribute_1", "attribute_2", tc.day_start_text(F.col("_bucket")).alias("start_time"),
        "published_transactions", "published_amount", total, amount, "last_arrival")


def finish_unified(parts: DataFrame, micros: int = tc.MICROS_PER_DAY) -> DataFrame:
    """Stacked report rows from additive parts (report, entity_id, attributes, _bucket)."""
    measured = parts.select(
        "report", "entity_id", "attribute_1", "attribute_2", "_bucket",
        *finish_measures(F.col("n_rows"), F.col("sum_amount"), F.col("other_amount"), F.col("n_amounts")),
    )
    return measured.select(
        "report", "entity_id", "attribute_1", "attribute_2", *report_tail(F.col("_bucket"), micros)
    ).select(*UNIFIED_REPORT_COLUMNS)


def all_daily_kpis(enriched: DataFrame, grains: tuple[Grain, ...] = GRAINS) -> DataFrame:
    """The four daily reports computed in one pass, stacked and tagged by report."""
    return finish_unified(grouping_sets_parts(enriched, grains))


def split_report(unified: DataFrame, grain: Grain) -> DataFrame:
    """One grain's rows of the stacked result, with that report's own columns and types."""
    id_type = "bigint" if grain.id_column == "customer_id" else "int"
    attrs = [F.col("attribute_1").alias(grain.attributes[0])]
    if len(grain.attributes) > 1:
        attrs.append(F.col("attribute_2").alias(grain.attributes[1]))
    return unified.where(F.col("report") == grain.report).select(
        F.col("entity_id").cast(id_type).alias(grain.id_column), *attrs,
        "time_window", "total_transactions", "total_amount", "avg_transaction_amount",
        "start_time", "end_time",
    )


def unify_report(report: DataFrame, grain: Grain) -> DataFrame:
    """A single grain's report in the stacked layout."""
    attrs = list(grain.attributes) + [None]
    return report.select(
        F.lit(grain.report).alias("report"),
        F.col(grain.id_column).cast("bigint").alias("entity_id"),
        F.col(attrs[0]).alias("attribute_1"),
        (F.col(attrs[1]) if attrs[1] else F.lit(None).cast("string")).alias("attribute_2"),
        "time_window", "total_transactions", "total_amount", "avg_transaction_amount",
        "start_time", "end_time",
    )
