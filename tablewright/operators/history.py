"""Monthly ranking history built from the 20-slot blocks of valid ranking pages.

The winner of a (source, month) is the valid page with the largest
(snapshot_ts, page_id).  It is found with one ``max`` over a struct that starts with
those two fields and carries the block, so:

* duplicates and arrival order cannot change it (``max`` is idempotent and
  order-free), and re-running gives the same rows;
* partial aggregation keeps a single candidate per group in each task before the
  only shuffle, so a hot source costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import MONTHS, month_name, parse_units, without_spaces, year_month
from tablewright.operators.pages import block_slots, daily_model_series, top20_valid, valid_blocks
from tablewright.operators.scan import prior_max

HISTORY_COLUMNS = ("source", "month", "slot", "Model", "Sales", "snapshot_ts", "page_id")


def month_key(key: str) -> Column:
    """The history key of a capture: 'month' (English name, no year) or 'year_month'."""
    if key == "month":
        return month_name("snapshot_ts")
    if key == "year_month":
        return year_month("snapshot_ts")
    raise ValueError(f"unknown history key {key!r}")


def winning_blocks(parsed: DataFrame, key: str = "month") -> DataFrame:
    """One row per source and key: the winning page's snapshot_ts, page_id and block."""
    blocks = valid_blocks(parsed).withColumn(key, month_key(key))
    return (
        blocks.groupBy("source", key)
        .agg(F.max(F.struct("snapshot_ts", "page_id", "block")).alias("w"))
        .select("source", key, "w.snapshot_ts", "w.page_id", "w.block")
    )


def build_history(parsed: DataFrame, key: str = "month") -> DataFrame:
    """20 rows per source and key: slot, Model, Sales, snapshot_ts and page_id of the winner."""
    return winning_blocks(parsed, key).select(
        "source", key, F.inline("block"), "snapshot_ts", "page_id"
    ).select("source", key, "slot", "Model", "Sales", "snapshot_ts", "page_id")


def merge_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two histories of :func:`build_history` as one: each month's newest page counts."""
    return newest_slots(old.unionByName(new))


def newest_slots(history: DataFrame) -> DataFrame:
    """Each month's slots from the newest page that ``history`` has for it."""
    return (
        history.groupBy("source", "month", "slot")
        .agg(F.max(F.struct("snapshot_ts", "page_id", "Model", "Sales")).alias("w"))
        .select("source", "month", "slot", "w.Model", "w.Sales", "w.snapshot_ts", "w.page_id")
    )


def upsert_month_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new 20-slot blocks into stored history.

    ``old``: source, month, slot, Model, Sales.  ``new``: the history rows of
    :func:`build_history`.  A month with a new block takes all 20 of its slots (and its
    page_id); other months keep their stored slots with a null page_id.
    """
    staged = old.select(
        "source", "month", "slot", F.lit(0).alias("_p"), "Model", "Sales",
        F.lit(None).cast("bigint").alias("page_id"),
    ).unionByName(
        new.select("source", "month", "slot", F.lit(1).alias("_p"), "Model", "Sales", "page_id")
    )
    return (
        staged.groupBy("source", "month", "slot")
        .agg(F.max(F.struct("_p", "Model", "Sales", "page_id")).alias("w"))
        .select("source", "month", "slot", "w.Model", "w.Sales", "w.page_id")
    )


def month_report(history: DataFrame) -> DataFrame:
    """The wide Data sheet: one row per source and slot, a Model/Sales pair per month.

    Conditional aggregation over the twelve known month names needs no extra job to
    discover pivot values.
    """
    pairs = []
    for m in MONTHS:
        is_m = F.col("month") == m
        pairs.append(F.max(F.when(is_m, F.col("Model"))).alias(f"{m}_Model"))
        pairs.append(F.max(F.when(is_m, F.col("Sales"))).alias(f"{m}_Sales"))
    return history.groupBy("source", "slot").agg(*pairs)


def history_short_months(history: DataFrame) -> DataFrame:
    """Months with fewer than 20 slots holding a Model ('' counts as filled)."""
    return (
        history.groupBy("source", "month")
        .agg(F.count("Model").cast("int").alias("filled_slots"), F.max("page_id").alias("page_id"))
        .filter(F.col("filled_slots") < 20)
    )


def model_month_series(history_ym: DataFrame) -> DataFrame:
    """Rank and registrations of each listed model per source and year_month."""
    return history_ym.filter(F.col("Model").isNotNull()).select(
        "source", "year_month", "slot", "Model", parse_units("Sales").alias("units")
    )


def _next_month(ym: Column) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), 1), "yyyy-MM")


def rank_movements(series: DataFrame) -> DataFrame:
    """Movement of each ranked model against the previous calendar month of its source."""
    previous = (
        series.groupBy("source", "year_month", "Model")
        .agg(F.min("slot").alias("previous_slot"))
        .select("source", _next_month(F.col("year_month")).alias("year_month"), "Model", "previous_slot")
    )
    ranked_months = series.select(
        "source", _next_month(F.col("year_month")).alias("year_month"), F.lit(True).alias("_had")
    ).distinct()
    joined = series.join(previous, ["source", "year_month", "Model"], "left").join(
        ranked_months, ["source", "year_month"], "left"
    )
    return joined.select(
        "source", "year_month", "slot", "Model", "previous_slot",
        (F.col("previous_slot") - F.col("slot")).alias("movement"),
        F.when(F.col("_had"), F.col("previous_slot").isNull()).alias("new_entry"),
    )


def history_change_log(parsed: DataFrame) -> DataFrame:
    """Every arrival of a valid ranking page that replaced the stored month.

    A page wins on arrival when its (snapshot_ts, page_id) exceeds that of every valid
    page of its source and month that arrived before it (arrival order: ingested_ts,
    then page_id).  The best earlier page is, by construction, the previous winner,
    so one prefix maximum over arrival order gives both the decision and the block
    to compare with.
    """
    blocks = valid_blocks(parsed).withColumn("month", month_name("snapshot_ts"))
    scanned = prior_max(
        blocks,
        keys=["source", "month"],
        order=["ingested_ts", "page_id"],
        value=F.struct("snapshot_ts", "page_id", "block"),
        out="prev",
    )
    wins = scanned.filter(
        F.col("prev").isNull()
        | (F.struct("snapshot_ts", "page_id") > F.struct("prev.snapshot_ts", "prev.page_id"))
    )
    differs = F.zip_with(
        "block", "prev.block",
        lambda a, b: ~(a["Model"].eqNullSafe(b["Model"]) & a["Sales"].eqNullSafe(b["Sales"])),
    )
    return wins.select(
        "page_id", "source", "month", "snapshot_ts", "ingested_ts",
        F.col("prev.page_id").alias("replaced_page_id"),
        F.when(F.col("prev").isNull(), F.lit(20))
        .otherwise(F.size(F.filter(differs, lambda d: d)))
        .cast("int")
        .alias("changed_slots"),
    )


def late_snapshot_audit(pages: DataFrame) -> DataFrame:
    """Captures that arrived after a newer capture of the same source and page type.

    Late means some capture with a strictly smaller ingested_ts has a strictly larger
    snapshot_ts.  Captures are first reduced to one row per distinct arrival time, so
    the prefix maximum over arrival times excludes ties.
    """
    keys = ["source", "page_type"]
    arrivals = pages.groupBy(*keys, "ingested_ts").agg(F.max("snapshot_ts").alias("newest"))
    scanned = prior_max(
        arrivals, keys=keys, order=["ingested_ts"], value=F.col("newest"), out="newest_before",
    ).select(*keys, "ingested_ts", "newest_before")
    late = pages.join(scanned, [*keys, "ingested_ts"]).filter(
        F.col("newest_before") > F.col("snapshot_ts")
    )
    # Wall-clock difference of two zone-less timestamps, independent of the session zone.
    micros = F.expr("timestampdiff(MICROSECOND, snapshot_ts, ingested_ts)")
    lag = F.floor(micros / F.lit(1_000_000.0))
    return late.select(
        "page_id", "source", "page_type", "snapshot_ts", "ingested_ts", lag.cast("bigint").alias("lag_seconds")
    )


def model_month_units_total(series: DataFrame) -> DataFrame:
    """Registrations per model and calendar month over all sources: year_month, Model,
    units (sum of the known counts, null when none is known), sources (sources listing
    the model that month) and best_slot (its highest ranking)."""
    return series.groupBy("year_month", "Model").agg(
        F.sum("units").alias("units"),
        F.countDistinct("source").alias("sources"),
        F.min("slot").alias("best_slot"),
    )


def settled_month_history(parsed: DataFrame) -> DataFrame:
    """The last known ranking of each month: source, year_month, slot, Model, Sales, page_id, settled.

    A page ranks its own month and the three before it, 21 rows apart.  The latest page that
    lists a month gives all of its slots; ``settled`` tells whether that page is of a later
    month, so that the ranking is final.
    """
    def month(back: int) -> Column:
        return F.date_format(F.add_months(F.to_date("snapshot_ts"), -back), "yyyy-MM")

    listed = F.array(*(
        F.struct(month(3 - b).alias("year_month"), block_slots(F.col("container_rows"), 21 * b + 1).alias("block")) for b in range(4)
    ))
    blocks = parsed.filter(top20_valid()).select("source", "snapshot_ts", "page_id", F.inline(listed))
    latest = (
        blocks.filter(F.exists("block", lambda s: s["Model"].isNotNull()))
        .groupBy("source", "year_month")
        .agg(F.max(F.struct("snapshot_ts", "page_id", "block")).alias("w"))
    )
    settled = year_month("w.snapshot_ts") > F.col("year_month")
    return latest.select("source", "year_month", F.inline("w.block"), "w.page_id", settled.alias("settled"))


def yearly_model_ranking(settled: DataFrame) -> DataFrame:
    """Each source's models by registrations over a year: source, year, Model, units, months,
    place, previous_units.

    Models with equal units share a place; one whose units are unknown has none.  A source
    lists at most 240 models a year, which bounds the windows.
    """
    yearly = (
        settled.filter(F.col("Model").isNotNull())
        .groupBy("source", F.substring("year_month", 1, 4).cast("int").alias("year"), "Model")
        .agg(F.sum(parse_units("Sales")).alias("units"), F.countDistinct("year_month").cast("int").alias("months"))
    )
    place = F.rank().over(Window.partitionBy("source", "year").orderBy(F.desc_nulls_last("units")))
    before = Window.partitionBy("source", "Model").orderBy("year")
    return yearly.select(
        "*", F.when(F.col("units").isNotNull(), place).alias("place"),
        F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("units").over(before)).alias("previous_units"),
    )


def source_outages(outcomes: DataFrame) -> DataFrame:
    """Unbroken runs of failed captures per source and page type: first_page_id, started_ts,
    last_failed_ts, pages, reasons, recovered_ts (null while it lasts).

    ``outcomes`` has one row per capture, with a null ``reason`` where it didn't fail.  All
    captures up to the next good one share the last good one before them, which names the run.
    """
    keys = ["source", "page_type"]
    at, failed = F.struct("snapshot_ts", "page_id"), F.col("reason").isNotNull()
    runs = prior_max(outcomes, keys, ["snapshot_ts", "page_id"], F.when(~failed, at), "last_good").groupBy(*keys, "last_good").agg(
        F.min(F.when(failed, at)).alias("first"), F.max(F.when(failed, F.col("snapshot_ts"))).alias("last_failed_ts"),
        F.count("reason").alias("pages"), F.sort_array(F.collect_set("reason")).alias("reasons"),
        F.max(F.when(~failed, F.col("snapshot_ts"))).alias("recovered_ts"),
    )
    return runs.filter(F.col("pages") > 0).select(
        *keys, F.col("first.page_id").alias("first_page_id"), F.col("first.snapshot_ts").alias("started_ts"),
        "last_failed_ts", "pages", "reasons", "recovered_ts",
    )


def new_registrations(parsed: DataFrame) -> DataFrame:
    """What each ranking page adds to the month-to-date figures before it: page_id, Model,
    source, snapshot_ts, units, since_ts and new_units.

    The figure before is the model's last one of the same source and month; without one the
    month counts from its start.  Corrections downwards give negative numbers.  Pages of the
    same moment count as one, that with the largest page_id, and a model listed twice has its
    higher place.
    """
    pages = valid_blocks(parsed).groupBy("source", "snapshot_ts").agg(F.max(F.struct("page_id", "block")).alias("w"))
    known = F.filter(
        F.transform("w.block", lambda s: F.struct(s["slot"].alias("slot"), s["Model"].alias("Model"), parse_units(s["Sales"]).alias("units"))),
        lambda s: s["Model"].isNotNull() & s["units"].isNotNull(),
    )
    once = F.filter("known", lambda s: ~F.exists("known", lambda o: (o["Model"] == s["Model"]) & (o["slot"] < s["slot"])))
    rows = pages.select("source", "snapshot_ts", "w.page_id", known.alias("known")).select("source", "snapshot_ts", "page_id", F.inline(once))
    month = F.trunc("snapshot_ts", "month").cast("timestamp_ntz")
    before = Window.partitionBy("source", "Model", "month").orderBy("snapshot_ts")
    return rows.withColumn("month", month).select(
        "page_id", "Model", "source", "snapshot_ts", "units",
        F.coalesce(F.lag("snapshot_ts").over(before), F.col("month")).alias("since_ts"),
        (F.col("units") - F.coalesce(F.lag("units").over(before), F.lit(0))).alias("new_units"),
    )


def daily_counts_in_ranking(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`daily_model_series` with the model's place in the month's ranking as
    it stood then: source, day, position, Model, units, ranking_page_id, slot, ranked_model and
    month_units.

    The ranking is that of the latest valid page of the same month up to the daily page.  Names
    match without regard to spaces, since daily pages leave some out; of several matches the
    highest place counts.  ``parsed`` should be a stored table, as it is read several times.
    """
    daily = daily_model_series(parsed)
    blocks = valid_blocks(parsed).select("source", "snapshot_ts", "page_id", "block").dropDuplicates(["page_id"])
    shown = parsed.join(daily.select("page_id").distinct(), "page_id", "left_semi").select("source", "snapshot_ts", "page_id").distinct()
    # rankings come before daily pages of the same moment
    events = blocks.select("source", "snapshot_ts", "page_id", F.lit(0).alias("kind")).unionByName(shown.withColumn("kind", F.lit(1)))
    ranking = F.when(F.col("kind") == 0, F.struct("snapshot_ts", "page_id"))
    seen = prior_max(events.withColumn("month", year_month("snapshot_ts")), ["source", "month"], ["snapshot_ts", "kind", "page_id"], ranking, "latest")
    seen = seen.filter("kind = 1").select("page_id", F.col("latest.page_id").alias("ranking_page_id"))
    name = without_spaces("Model")
    listed = blocks.select(
        F.col("page_id").alias("ranking_page_id"), F.posexplode("block").alias("_", "s")
    ).select("ranking_page_id", without_spaces("s.Model").alias("name"), F.struct("s.slot", "s.Model", "s.Sales").alias("s"))
    places = listed.filter("name IS NOT NULL").groupBy("ranking_page_id", "name").agg(F.min("s").alias("s"))
    return daily.join(seen, "page_id", "left").withColumn("name", name).join(places, ["ranking_page_id", "name"], "left").select(
        "source", "day", "position", "Model", "units", "ranking_page_id", "s.slot", F.col("s.Model").alias("ranked_model"),
        parse_units("s.Sales").alias("month_units"),
    )
