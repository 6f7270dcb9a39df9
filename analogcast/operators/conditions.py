"""Present conditions from live feeds: current speed, traffic memory, weather memory.

A *moment* is the time conditions are scored at. Snapshot choice is reduced
to one current and one recent snapshot per moment before any fan-out, so the
work per moment is one row per segment and memory step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.config import DEFAULT_PARAMS, SLOTS_PER_WEEK, ForecastParams
from analogcast.functions.timegrid import tick_of, week_slot_of_tick
from analogcast.functions.weather_codes import weather_cost
from analogcast.operators.profile import weekly_medians
from analogcast.sources.station_pages import has_report


def _ts(value):
    return F.lit(value).cast("timestamp_ntz")


def latest_current_snapshot(current: DataFrame, as_of) -> DataFrame:
    """One-row frame: the newest valid current snapshot with ``as_of`` at or before the moment."""
    return (
        current.filter(F.col("as_of") <= _ts(as_of))
        .agg(F.max_by("snapshot_id", F.struct("as_of", F.col("snapshot_id"))).alias("snapshot_id"))
        .filter(F.col("snapshot_id").isNotNull())
    )


def latest_recent_snapshot(recent: DataFrame, as_of) -> DataFrame:
    """One-row frame: the newest valid recent snapshot with ``start`` at or before the moment."""
    return (
        recent.filter(F.col("start") <= _ts(as_of))
        .agg(F.max_by("snapshot_id", F.struct("start", F.col("snapshot_id"))).alias("snapshot_id"))
        .filter(F.col("snapshot_id").isNotNull())
    )


def moments_for(as_of, current: DataFrame, recent: DataFrame) -> DataFrame:
    """``as_of, current_id, recent_id`` for one moment."""
    cur = latest_current_snapshot(current, as_of).select(F.col("snapshot_id").alias("current_id"))
    rec = latest_recent_snapshot(recent, as_of).select(F.col("snapshot_id").alias("recent_id"))
    return cur.join(rec, how="full").select(_ts(as_of).alias("as_of"), "current_id", "recent_id")


def _latest_by_time(moments: DataFrame, snaps: DataFrame, time_col: str, out: str) -> DataFrame:
    """Per moment, the newest snapshot whose ``time_col`` is at or before it.

    An as-of join written as an equi-join on days: each moment meets the
    snapshots of its own day. A day without an earlier one takes the newest of
    all days before, a running maximum over one row per day.
    """
    def day(c):
        return F.unix_date(F.to_date(c))

    m = moments.select("as_of", day(F.col("as_of")).alias("_day"))
    s = snaps.select(day(F.col(time_col)).alias("_day"), F.struct(F.col(time_col).alias("t"), F.col("snapshot_id").alias("id")).alias("_snap"))
    own = m.join(s, "_day").filter(F.col("_snap.t") <= F.col("as_of")).groupBy("as_of").agg(F.max("_snap").alias("_own"))
    days = m.select("_day", F.lit(None).alias("_snap")).unionByName(s).groupBy("_day").agg(F.max("_snap").alias("_last"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_last").over(before).alias("_before"))
    found = m.join(days, "_day").join(own, "as_of", "left").select("as_of", F.coalesce("_own", "_before")["id"].alias(out))
    return found.filter(F.col(out).isNotNull())


def moments_table(moments: DataFrame, current: DataFrame, recent: DataFrame) -> DataFrame:
    """``as_of, current_id, recent_id`` for many moments at once (see :func:`moments_for`)."""
    m = moments.select("as_of").distinct()
    cur = _latest_by_time(m, current, "as_of", "current_id")
    rec = _latest_by_time(m, recent, "start", "recent_id")
    return m.join(cur, "as_of", "left").join(rec, "as_of", "left")


def resolve_current_speeds(
    moments: DataFrame,
    current_rows: DataFrame,
    recent_keys: DataFrame,
    profile: DataFrame,
) -> DataFrame:
    """Per moment and segment of its recent snapshot: the live speed if fresh, else the profile median.

    ``profile`` should already include borrowed profiles for feed segments without history.
    """
    ids = recent_keys.select(F.col("snapshot_id").alias("recent_id"), "pair_id").distinct()
    per_moment = moments.join(ids, "recent_id").withColumn(
        "week_slot", week_slot_of_tick(tick_of(F.col("as_of")))
    )
    live = current_rows.select(
        F.col("snapshot_id").alias("current_id"), "pair_id", F.col("speed").alias("_live"), "stale"
    ).dropDuplicates(["current_id", "pair_id"])
    # Dealt out by segment: a profile is small in a file but too large to send whole to every executor.
    joined = per_moment.join(live, ["current_id", "pair_id"], "left").join(weekly_medians(profile).hint("merge"), "pair_id", "left")
    fresh = F.col("_live").isNotNull() & ~F.coalesce(F.col("stale"), F.lit(False))
    return joined.select(
        "as_of",
        "current_id",
        "recent_id",
        "pair_id",
        F.when(fresh, F.col("_live")).otherwise(F.get("_usual", F.col("week_slot"))).alias("speed"),
        F.when(fresh, F.lit("live")).otherwise(F.lit("profile")).alias("source"),
    )


def live_traffic_scores(
    speeds: DataFrame,
    recent_keys: DataFrame,
    profile: DataFrame,
    weights: Sequence[float],
) -> DataFrame:
    """Decay-weighted residuals of the last ``len(weights)`` steps, current speed at age 0.

    ``speeds`` comes from :func:`resolve_current_speeds`, ``recent_keys`` lists each segment's recent speeds in
    ``values``, newest last. Step ``a`` uses weight ``w[a+1]`` and the profile median at week slot
    ``tick(as_of) - a``; missing values contribute 0. Scores are never divided.
    """
    warr = F.array(*[F.lit(float(w)) for w in weights])
    known = recent_keys.select(F.col("snapshot_id").alias("recent_id"), "pair_id", "values")
    now = speeds.withColumn("_slot", week_slot_of_tick(tick_of(F.col("as_of"))))

    def term(speed, age):
        usual = F.get("_usual", F.pmod(F.col("_slot") - age, F.lit(SLOTS_PER_WEEK)))
        return F.coalesce(F.get(warr, age) * (speed - usual), F.lit(0.0))

    ages = F.array(*[F.lit(age) for age in range(1, len(weights))]).cast("array<int>")
    past = F.aggregate(ages, F.lit(0.0), lambda total, age: total + term(F.get("values", F.size("values") - age), age))
    # A week of medians and six hours of speeds stay lists, so there is one row for each moment and segment.
    met = now.join(known.hint("merge"), ["recent_id", "pair_id"], "left").join(weekly_medians(profile).hint("merge"), "pair_id", "left")
    terms = met.select("as_of", "pair_id", term(F.col("speed"), F.lit(0)).alias("_now"), past.alias("_past"))
    return terms.groupBy("as_of", "pair_id").agg((F.max("_now") + F.coalesce(F.sum("_past"), F.lit(0.0))).alias("traffic_score"))


def pages_in_use(pages: DataFrame, moments: DataFrame) -> DataFrame:
    """The station pages that count at each of many moments: per station the newest with a report.

    ``station_code`` becomes a struct of ``as_of`` and the code, so what is done per station afterwards is done per
    moment too. A page counts from its fetch to the station's next one; it meets the moments of those days.
    """
    def day(c):
        return F.unix_date(F.to_date(c))

    by_time = Window.partitionBy("station_code").orderBy("fetched_at", "page_id")
    spans = pages.filter(has_report(F.col("format"), F.col("body"))).select("page_id", "station_code", "fetched_at", F.lead("fetched_at").over(by_time).alias("_until"))
    last = F.coalesce("_until", _ts(moments.agg(F.max("as_of")).first()[0]))
    days = F.sequence(day(F.col("fetched_at")), F.greatest(day(F.col("fetched_at")), day(last)))
    met = spans.withColumn("_day", F.explode(days)).join(moments.select("as_of", day(F.col("as_of")).alias("_day")), "_day")
    used = met.filter((F.col("fetched_at") <= F.col("as_of")) & (F.col("_until").isNull() | (F.col("as_of") < F.col("_until"))))
    key = F.struct("as_of", "station_code").alias("station_code")
    return used.select("page_id", "as_of").join(pages, "page_id").select("page_id", key, "fetched_at", "format", "body")


def recent_weather_sequence(reports: DataFrame, as_of, memory: int = DEFAULT_PARAMS.memory) -> DataFrame:
    """Per station, the class at each of ``memory`` five-minute steps before ``as_of``.

    Uses the station's latest table page fetched at or before ``as_of`` that
    holds a report. Reports newest first are kept up to and including the first
    older than ``memory`` steps; each step takes the report nearest in age,
    the newer one on ties. This is an as-of join: steps and reports are
    interleaved by age and each step looks to its neighbours.
    """
    eligible = reports.filter(F.col("fetched_at") <= _ts(as_of))
    latest = eligible.groupBy("station_code").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    rep = reports.join(latest, ["station_code", "page_id"]).select("station_code", "age", "report_no", "weather")
    first_old = rep.filter(F.col("age") > memory).groupBy("station_code").agg(F.min("age").alias("_cut"))
    kept = rep.join(first_old, "station_code", "left").filter(
        (F.col("age") <= memory) | (F.col("age") == F.col("_cut"))
    )
    # Of reports with the same age the newest counts.
    kept = kept.groupBy("station_code", "age").agg(F.min("report_no").alias("report_no"), F.min_by("weather", "report_no").alias("weather"))
    steps = latest.select(
        "station_code", F.explode(F.sequence(F.lit(0), F.lit(memory - 1))).alias("step")
    )
    events = kept.select(
        "station_code",
        F.col("age").alias("pos"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("age"), F.col("report_no"), F.col("weather")).alias("_rep"),
        F.lit(None).cast("int").alias("step"),
    ).unionByName(
        steps.select(
            "station_code",
            F.col("step").cast("long").alias("pos"),
            F.lit(1).alias("_kind"),
            F.lit(None).cast("struct<age:bigint,report_no:int,weather:string>").alias("_rep"),
            "step",
        )
    )
    order = ["pos", "_kind", F.col("_rep.report_no")]
    w_prev = Window.partitionBy("station_code").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy("station_code").orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    nb = events.withColumn("_prev", F.last("_rep", ignorenulls=True).over(w_prev)).withColumn(
        "_next", F.first("_rep", ignorenulls=True).over(w_next)
    )
    st = nb.filter(F.col("_kind") == 1)
    d_prev = F.col("step") - F.col("_prev.age")
    d_next = F.col("_next.age") - F.col("step")
    pick_prev = F.col("_prev").isNotNull() & (F.col("_next").isNull() | (d_prev <= d_next))
    return st.select(
        "station_code",
        F.col("step").cast("int").alias("step"),
        F.when(pick_prev, F.col("_prev.weather")).otherwise(F.col("_next.weather")).alias("weather"),
    ).filter(F.col("weather").isNotNull())


def station_weather_scores(sequence: DataFrame, weights: Sequence[float], params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """``sum w[step+1] * cost`` per station; never divided."""
    warr = F.array(*[F.lit(float(w)) for w in weights])
    return sequence.groupBy("station_code").agg(
        F.sum(F.element_at(warr, F.col("step") + 1) * weather_cost(F.col("weather"), params.weather_costs)).alias(
            "weather_score"
        )
    )


def segment_weather_scores(station_scores: DataFrame, assignment: DataFrame) -> DataFrame:
    """Spread each station's score to its assigned segments."""
    return assignment.select("pair_id", "station_code").join(station_scores, "station_code").select(
        "pair_id", "station_code", "weather_score"
    )
