"""Named jobs of the forecaster. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Optional keyword arguments set each job's parameters; without them, moments
default to the newest valid current-feed snapshot, date ranges are open and
the forecast is the live one with weather and traffic matching on.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.config import DEFAULT_PARAMS, FORECAST_STATS, PROFILE_STATS, RESIDUAL_STATS, TRAVEL_STATS, ForecastParams
from analogcast.functions.timegrid import from_ordinal, to_ordinal
from analogcast.operators import analogs as A
from analogcast.operators import forecast as FC
from analogcast.operators.departures import trip_minutes
from analogcast.operators import profile as P
from analogcast.operators.episodes import slowdown_episodes as _slowdown_episodes
from analogcast.operators.episodes import tick_departures
from analogcast.operators.storms import storm_effects as _storm_effects
from analogcast.operators.profile_moves import weekly_moves
from analogcast.operators.feed_history import feed_speeds, missing_speeds
from analogcast.operators.features import attach_residual, attach_weather, memories, number_rows
from analogcast.functions.weather_codes import weather_cost
from analogcast.operators.stations import nearest_station as _nearest_station
from analogcast.plans import requests as Q
from analogcast.plans.pipeline import Pipeline, moment_week_slot
from analogcast.sources import feeds, readings as R, station_pages
from analogcast.sources.catalog import segment_centroids as _segment_centroids
from analogcast.sources.catalog import station_directory as _station_directory
from analogcast.sources.road_volumes import road_volume_table as _road_volume_table
from analogcast.sources.requests import resolve_scenarios
from analogcast.session import materialize, work_folder
from analogcast.sinks import documents as D
from analogcast.sinks.tables import append_feed_speeds, export_features_csv, merge_stored_profiles, read_stored_profiles, store_version, write_features


def _pl(spark, data_dir, params=None, reuse: bool = False) -> Pipeline:
    return Pipeline(spark, data_dir, params or DEFAULT_PARAMS, reuse)


# ---- raw archive ---------------------------------------------------------------

def sentinel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive lines without the missing-value sentinel in any cell."""
    raw = _pl(spark, data_dir).raw_readings
    return R.drop_sentinel_rows(raw).select("seq", "pair_id", "insert_time", "speed")


def timestamp_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its time read from either date style."""
    return R.normalize_timestamps(_pl(spark, data_dir).raw_readings)


def grid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapped time, ticks and calendar keys of every line whose time parses."""
    return R.grid_keys(_pl(spark, data_dir).raw_readings)


def ordinal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times as ``YYYYDOY.fff`` ordinals and back."""
    ts = R.normalize_timestamps(_pl(spark, data_dir).raw_readings).filter(F.col("ts").isNotNull())
    return ts.select("seq", to_ordinal(F.col("ts")).alias("ordinal")).withColumn("back", from_ordinal(F.col("ordinal")))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings on the five-minute grid for catalog segments."""
    return _pl(spark, data_dir).clean


def clean_readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines set aside by cleaning, with the reason."""
    return _pl(spark, data_dir).cleaned.quarantine


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment id seen in the catalog or the archive."""
    pl = _pl(spark, data_dir)
    return R.segment_catalog(pl.raw_readings, pl.segments)


def reading_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, what validation does to its archive lines."""
    pl = _pl(spark, data_dir)
    return R.reading_quality_summary(pl.raw_readings, pl.segments)


def date_range_readings(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Clean readings with snapped time inside inclusive bounds."""
    clean = _pl(spark, data_dir).clean
    return R.date_range(clean, start, end).select("seq", "pair_id", "snapped", "speed")


def day_slot_history(spark: SparkSession, data_dir: str, pair_ids=None, day_choice="weekday", slot: int = 96) -> DataFrame:
    """Clean readings of given segments (all catalog segments by default) at one slot and day choice."""
    pl = _pl(spark, data_dir)
    clean = pl.clean
    if pair_ids is None:
        return clean.filter(F.col("dow").isin(R.day_choice_dows(day_choice)) & (F.col("slot") == int(slot))).select(
            "seq", "pair_id", "snapped", "dow", "slot", "speed"
        )
    return R.day_slot_history(clean, pair_ids, day_choice, slot)


def row_numbers(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Row numbers of clean readings inside a date range, per segment in time order."""
    clean = R.date_range(_pl(spark, data_dir).clean, start, end)
    return number_rows(clean).select("seq", "pair_id", "tick", "row_no")


# ---- profiles ------------------------------------------------------------------

def segment_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed of every segment over all its readings."""
    return P.segment_mean_speed(_pl(spark, data_dir).clean)


def raw_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact statistics per occupied segment, weekday and slot."""
    return P.raw_profile_quantiles(_pl(spark, data_dir).clean)


def approx_weekly_profile(spark: SparkSession, data_dir: str, accuracy: int = DEFAULT_PARAMS.approx_accuracy) -> DataFrame:
    """Approximate cell percentiles with bounded memory per cell."""
    return P.approx_profile_quantiles(_pl(spark, data_dir).clean, accuracy)


def profile_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete 7 x 288 grid of cell statistics before smoothing."""
    return P.fill_profile(P.raw_profile_quantiles(_pl(spark, data_dir).clean))


def profile_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled grid smoothed with a circular one-hour mean."""
    pl = _pl(spark, data_dir)
    return P.smooth_profile(P.fill_profile(P.raw_profile_quantiles(pl.clean)), pl.params).select(*P.PROFILE_COLUMNS)


def _new_profiles(pl: Pipeline, stored: DataFrame | None, as_of=None) -> DataFrame:
    """Profiles of the segments that ``stored`` lacks; readings of the others are dropped before they are summed up."""
    if stored is None:
        return pl.profile(as_of)
    readings = pl.clean.join(stored.select("pair_id").distinct(), "pair_id", "left_anti")
    return materialize(P.build_weekly_profile(readings, as_of, pl.params))


def weekly_profile(spark: SparkSession, data_dir: str, as_of=None, stored: DataFrame | None = None, store=None) -> DataFrame:
    """Smoothed weekly profile; segments already stored keep their stored rows.

    ``stored`` is a profile table already read; ``store`` a profile table folder
    that gains the profiles of segments it does not hold.
    """
    pl = _pl(spark, data_dir)
    if store is not None:
        return merge_stored_profiles(_new_profiles(pl, read_stored_profiles(spark, store), as_of), store)
    built = _new_profiles(pl, stored, as_of)
    return built if stored is None else P.merge_profiles(stored, built)


def profile_merge(spark: SparkSession, data_dir: str, stored: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Upsert of freshly built profiles into a stored table (empty by default), or into the one in the folder ``store``."""
    return weekly_profile(spark, data_dir, stored=stored, store=store)


def profile_upkeep(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How far each segment's usual speeds moved every week, after the stored readings and profiles were brought up to date.

    New archive lines are taken in once and added to the reading store in ``folder`` (default: under the session's
    checkpoint folder). Profiles of segments with new readings are built again from its speed counts.
    """
    pl = _pl(spark, data_dir)
    store = pl.reading_store(folder)
    store.refresh_profiles(pl.segments, pl.params)
    known = pl.segments.select("pair_id").distinct()
    newest = store.clean.join(known, "pair_id", "left_semi").agg(F.max("day").alias("day"))
    return weekly_moves(store.counts().join(known, "pair_id", "left_semi"), newest, pl.params)


def segment_ceilings(spark: SparkSession, data_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Highest recorded speed of every catalog segment; kept as JSON documents in the folder ``store`` if given."""
    pl = _pl(spark, data_dir)
    found = P.segment_ceilings(pl.clean, pl.segments, as_of, pl.params.ceiling_fill)
    return found if store is None else store_version(found, store, "json")


def reading_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean reading's departure from its profile median."""
    pl = _pl(spark, data_dir)
    return attach_residual(pl.clean, pl.profile()).select("seq", "pair_id", "tick", "speed", "p50", "residual")


# ---- stations and weather ------------------------------------------------------

def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per station code."""
    return _station_directory(_pl(spark, data_dir).stations)


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position of every segment's polyline."""
    return _segment_centroids(_pl(spark, data_dir).segments)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest live station of every located segment."""
    pl = _pl(spark, data_dir)
    return _nearest_station(_segment_centroids(pl.segments), pl.stations)


def station_assignment(spark: SparkSession, data_dir: str, default_code=None, store: str | None = None, only: str | None = None) -> DataFrame:
    """Every catalog segment's station: the nearest, or the default when unlocated. ``only`` names one station for all.

    Kept as JSON documents in the folder ``store`` if given.
    """
    found = _pl(spark, data_dir).assignment(default_code, only)
    return found if store is None else store_version(found, store, "json")


def station_archive_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """All monthly archive files as one report table; kept in the folder ``store`` if given."""
    found = _pl(spark, data_dir).archive.reports
    return found if store is None else store_version(found, store)


def station_archive_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file, the number of short data lines skipped."""
    return _pl(spark, data_dir).archive.skipped


def weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive reports with nearest hour and weather class."""
    return _pl(spark, data_dir).weather_reports


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather class per station and hour."""
    return _pl(spark, data_dir).hourly


def reading_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather class of each clean reading at its nearest hour."""
    pl = _pl(spark, data_dir)
    return attach_weather(pl.clean, pl.assignment(), pl.hourly).select(
        "seq", "pair_id", "station_code", "hour_ts", "weather"
    )


def traffic_memory(spark: SparkSession, data_dir: str, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Six-hour decay-weighted memory of each reading's preceding residuals."""
    pl = _pl(spark, data_dir, params)
    res = number_rows(attach_residual(pl.clean, pl.profile()), pl.params)
    scored = memories(res.select("seq", "pair_id", "tick", "row_no", "residual"), {"traffic_score": "residual"}, pl.weights, pl.params)
    return scored.select("seq", "pair_id", "row_no", "traffic_score")


def weather_memory(spark: SparkSession, data_dir: str, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Six-hour decay-weighted memory of the weather cost preceding each reading."""
    pl = _pl(spark, data_dir, params)
    rw = attach_weather(pl.clean, pl.assignment(), pl.hourly).withColumn(
        "_cost", weather_cost(F.col("weather"), pl.params.weather_costs)
    )
    numbered = number_rows(rw, pl.params).select("seq", "pair_id", "tick", "row_no", "_cost")
    return memories(numbered, {"weather_score": "_cost"}, pl.weights, pl.params).select("seq", "pair_id", "weather_score")


def reading_features(spark: SparkSession, data_dir: str, as_of=None, csv_folder: str | None = None, store: str | None = None) -> DataFrame:
    """The feature table of all profiled segments.

    Written sorted by segment and tick to the new folder ``store``, and as CSV per segment to the new ``csv_folder``, if given.
    """
    from analogcast.operators.features import FEATURE_COLUMNS

    found = _pl(spark, data_dir, reuse=True).features(as_of).select(*FEATURE_COLUMNS)
    if csv_folder is not None:
        export_features_csv(found, csv_folder)
    if store is not None:
        write_features(found, store)
        return spark.read.schema(found.schema).parquet(store)
    return found


def slowdown_episodes(spark: SparkSession, data_dir: str, drop: float = 15, gap_minutes: int = 30) -> DataFrame:
    """Every spell in which a segment ran ``drop`` mph or more below its profile, with length, depth and weather."""
    pl = _pl(spark, data_dir, reuse=True)
    found = _slowdown_episodes(tick_departures(attach_residual(pl.clean, pl.profile())), drop, gap_minutes)
    return attach_weather(found, pl.assignment(), pl.hourly).select("pair_id", "start_ts", "end_ts", "ticks", "worst", "weather")


def storm_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each spell of bad weather pressed each segment below its usual speed, and when it was back to usual."""
    pl = _pl(spark, data_dir, reuse=True)
    nearest = _nearest_station(_segment_centroids(pl.segments), pl.stations)
    return _storm_effects(attach_residual(pl.clean, pl.profile()), nearest, pl.hourly)


# ---- live feeds and pages ------------------------------------------------------

def current_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-feed snapshots flattened to one row per segment."""
    return _pl(spark, data_dir).current_rows.rows


def recent_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-feed snapshots flattened to one row per segment and position."""
    return _pl(spark, data_dir).recent_rows.rows


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed payloads that are not valid JSON documents of their feed."""
    pl = _pl(spark, data_dir)
    return pl.current.quarantine.unionByName(pl.recent.quarantine)


def live_speed_archiving(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Speeds of all landed recent feeds that the readings archive lacks.

    With ``store`` the rows are appended to the table ``<store>/speeds``, which
    a second run leaves as it is, and payloads that can't be read go to
    ``<store>/quarantine``; the result is what the table holds.
    """
    pl = _pl(spark, data_dir)
    recent = feeds.recent_snapshots(pl.snapshots.unionByName(pl.table("feed_archive")))
    found = missing_speeds(feed_speeds(feeds.recent_keys(recent.rows), pl.segments), pl.clean)
    if store is None:
        return found
    store_version(recent.quarantine, f"{store}/quarantine")
    return append_feed_speeds(found, f"{store}/speeds")


def station_page_reports(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every report on landed station table pages, aged from ``as_of``."""
    pl = _pl(spark, data_dir)
    as_of = pl.resolve_as_of(as_of)
    return pl.page_reports(as_of).select(
        "page_id", "station_code", "report_no", "report_ts", "condition", "weather", "age"
    )


def station_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classified last headline of each landed station feed page."""
    return station_pages.station_headlines(_pl(spark, data_dir).table("station_pages"))


def recent_weather_sequence(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each station's weather class at the 72 steps before ``as_of``."""
    pl = _pl(spark, data_dir)
    return pl.weather_sequence(pl.resolve_as_of(as_of))


def live_weather_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Station weather memory spread to the segments assigned to each station."""
    pl = _pl(spark, data_dir)
    return pl.weather_scores(pl.resolve_as_of(as_of))


def severity_radius(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Matching radius per segment from its current weather score."""
    pl = _pl(spark, data_dir)
    ws = pl.weather_scores(pl.resolve_as_of(as_of))
    return ws.select("pair_id", "weather_score", A.severity_radius(F.col("weather_score"), pl.params).alias("radius_minutes"))


def borrowed_profiles(spark: SparkSession, data_dir: str, donor=None) -> DataFrame:
    """Donor profiles for feed segments without history."""
    pl = _pl(spark, data_dir)
    return pl.borrowed(pl.profile(), donor)


def current_speeds(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Speed now of every segment in the recent feed."""
    pl = _pl(spark, data_dir, reuse=True)
    as_of = pl.resolve_as_of(as_of)
    return pl.current_speeds(as_of, pl.profile(as_of)).select("pair_id", "speed", "source")


def live_traffic_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Six-hour live traffic memory of every feed segment."""
    pl = _pl(spark, data_dir, reuse=True)
    as_of = pl.resolve_as_of(as_of)
    return pl.traffic_scores(as_of, pl.profile(as_of)).select("pair_id", "traffic_score")


def live_conditions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Traffic score, weather score and current speed of every feed segment at a moment."""
    pl = _pl(spark, data_dir, reuse=True)
    as_of = pl.resolve_as_of(as_of)
    return pl.live_conditions(as_of, pl.profile(as_of))


def road_volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed road count stations."""
    return _road_volume_table(_pl(spark, data_dir).table("road_volumes"))


def scenario_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted request resolved into days, baseline day, start and filters."""
    return resolve_scenarios(_pl(spark, data_dir).table("forecast_requests")).select(
        "request_id", "mode", "days", "baseline_dow", "start", "use_weather", "use_traffic"
    )


# ---- analog search and forecasts -----------------------------------------------

def _stages(spark, data_dir, as_of=None, start=None, end=None, conditions=None, params=DEFAULT_PARAMS) -> dict:
    pl = _pl(spark, data_dir, params, reuse=True)
    start, end = (None if t is None else pl.resolve_as_of(t) for t in (start, end))
    if conditions is not None:
        absent = {c: F.lit(0.0) for c in ("traffic_score", "weather_score", "current_speed") if c not in conditions.columns}
        conditions = conditions.withColumns(absent)
    return pl.live_forecast_stages(as_of, start=start, end=end, conditions=conditions)


def weather_band_matches(
    spark: SparkSession, data_dir: str, as_of=None, start=None, end=None, conditions: DataFrame | None = None, params: ForecastParams = DEFAULT_PARAMS
) -> DataFrame:
    """History between ``start`` and ``end`` whose weather memory is close to each segment's current weather score.

    ``conditions`` (``pair_id, weather_score``) replaces the scores of the live pages.
    """
    st = _stages(spark, data_dir, as_of, start, end, conditions, params)
    band = A.weather_band(st["history"], st["scenario"], params)
    return band.select("seq", "pair_id", "row_no", "weather_score")


def traffic_band_matches(
    spark: SparkSession, data_dir: str, as_of=None, start=None, end=None, conditions: DataFrame | None = None, params: ForecastParams = DEFAULT_PARAMS
) -> DataFrame:
    """Weather-matched history ranked near each segment's current traffic score.

    ``conditions`` (``pair_id, traffic_score, weather_score``) replaces the scores of the live feeds.
    """
    st = _stages(spark, data_dir, as_of, start, end, conditions, params)
    band = A.traffic_band(A.weather_band(st["history"], st["scenario"], params), st["scenario"], params)
    return band.select("seq", "pair_id", "row_no", "rank", "band")


def time_neighbourhood_matches(spark: SparkSession, data_dir: str, as_of=None, radius_minutes: int = 30, dows=None) -> DataFrame:
    """Feature rows within a circular radius of the moment's week slot on allowed weekdays."""
    pl = _pl(spark, data_dir)
    as_of = pl.resolve_as_of(as_of)
    ws = moment_week_slot(as_of)
    dows = dows if dows is not None else [ws // 288]
    return A.time_neighbourhood(pl.features(as_of), ws, radius_minutes, dows).select("seq", "pair_id", "week_slot")


def relaxation_level(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Chosen relaxation level per segment of the live search."""
    return _stages(spark, data_dir, as_of)["relaxed"].select("pair_id", "level", "n", "status")


def analog_search(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The analogs chosen for each segment by the live search."""
    st = _stages(spark, data_dir, as_of)
    return st["analogs"].select("pair_id", "seq", "ts", "row_no", "level", "traffic_score", "weather_score", "residual")


def analog_futures(spark: SparkSession, data_dir: str, as_of=None, start=None, end=None, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Every analog between ``start`` and ``end`` with the residuals of the ``params.horizon`` rows or steps after it."""
    return _stages(spark, data_dir, as_of, start, end, params=params)["futures"].select("pair_id", "analog_seq", "horizon", "future_residual")


def horizon_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Seven residual statistics per segment and horizon."""
    return _stages(spark, data_dir, as_of)["quantiles"].select("pair_id", "horizon", *RESIDUAL_STATS)


def baseline_ahead(spark: SparkSession, data_dir: str, as_of=None, start=None) -> DataFrame:
    """Profile statistics for the H steps after the start, rolling over the week."""
    pl = _pl(spark, data_dir)
    as_of = pl.resolve_as_of(as_of)
    start = pl.resolve_as_of(start) if start is not None else as_of
    from analogcast.plans.pipeline import moment_tick

    profile = pl.profile(as_of)
    starts = profile.select("pair_id").distinct().select(
        F.lit(0).alias("scenario_id"),
        "pair_id",
        F.lit(moment_tick(start)).cast("long").alias("start_tick"),
        F.lit(moment_week_slot(start)).alias("baseline_week_slot"),
    )
    return FC.baseline_ahead(starts, profile, pl.params.horizon).select(
        "pair_id", "horizon", "ts", "week_slot", *PROFILE_STATS
    )


def blend_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Residual statistics turned back into speeds."""
    return _stages(spark, data_dir, as_of)["blended"].select("pair_id", "horizon", *FORECAST_STATS)


def spread_percentiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Blended speed bands kept a minimum distance from the median."""
    return _stages(spark, data_dir, as_of)["bands"].select("pair_id", "horizon", *FORECAST_STATS)


def forecast_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Forecast status of every catalog segment."""
    return _stages(spark, data_dir, as_of)["coverage"].select("pair_id", "status")


def travel_time_bands(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Travel-time bands from the speed bands and segment lengths."""
    pl = _pl(spark, data_dir, reuse=True)
    st = pl.live_forecast_stages(as_of)
    return FC.travel_time_bands(st["bands"].select("pair_id", "horizon", *FORECAST_STATS), pl.segments).select(
        "pair_id", "horizon", *TRAVEL_STATS
    )


def _bands_with_status(st: dict) -> DataFrame:
    bands = st["bands"].join(st["baseline"].select(*A.KEYS, "horizon", "ts"), [*A.KEYS, "horizon"])
    cov = st["coverage"]
    return cov.join(bands, A.KEYS, "left").select(
        "pair_id", "status", "horizon", "ts", *FORECAST_STATS
    )


def live_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    use_weather: bool = True,
    use_traffic: bool = True,
    day: str = "today",
    start=None,
    end=None,
    archive_end=None,
    params: ForecastParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Percentile speed bands for the next 24 hours on every catalog segment.

    ``day`` chooses the weekdays that past situations may come from (``today``,
    ``weekday``, ``weekend``, a weekday's name or 0 to 6), ``start`` and ``end``
    their dates. Readings from ``archive_end`` on (default: after ``as_of``) are taken as unknown.
    Segments with status ``ok`` get a row for each of the ``params.horizon`` steps; the others one row with their status.
    """
    pl = _pl(spark, data_dir, params, reuse=True)
    as_of = pl.resolve_as_of(as_of)
    start, end = (None if t is None else pl.resolve_as_of(t) for t in (start, end))
    known = None if archive_end is None else pl.resolve_as_of(archive_end) - timedelta(microseconds=1)
    return _bands_with_status(pl.live_forecast_stages(as_of, use_weather, use_traffic, _day_choice(day, as_of)[0], start, end, known))


_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def _day_choice(day: str, on: datetime) -> tuple[list[int], int]:
    """Allowed weekdays and baseline weekday of a day choice seen on date ``on``."""
    d0 = on.weekday()
    c = str(day).strip().lower()
    if c == "today":
        return [d0], d0
    if c == "weekday":
        return [0, 1, 2, 3, 4], (1 if d0 >= 5 else d0)
    if c == "weekend":
        return [5, 6], max(5, d0)
    if c in _WEEKDAYS:
        n = _WEEKDAYS.index(c)
        return [n], n
    if c.isdigit() and 0 <= int(c) <= 6:
        return [int(c)], int(c)
    raise ValueError(f"unknown day choice: {day!r}")


def typical_day_outlook(spark: SparkSession, data_dir: str, day: str = "friday", clock: str = "17:30", on=None) -> DataFrame:
    """Percentile speed bands for a chosen weekday and clock time.

    History at exactly that slot (the day's own class when too few), both
    memory scores zero and the profile median as the starting speed. The
    forecast steps are dated from ``on`` (default: the newest reading's date).
    Segments with status ``ok`` get H rows; the others one row with their status.
    """
    pl = _pl(spark, data_dir, reuse=True)
    on = pl.resolve_as_of(on) if on is not None else pl.latest_reading
    if on is None:
        raise ValueError("no clean readings to date the outlook from")
    hh, mm = (int(x) for x in clock.strip().split(":"))
    start = on.replace(hour=hh, minute=mm, second=0, microsecond=0)
    days, baseline_dow = _day_choice(day, start)
    return _bands_with_status(pl.typical_stages(days, baseline_dow, start))


def _report_rows(rows: DataFrame, cap: float, *columns: str) -> DataFrame:
    """Readings as a report shows them: speeds up to ``cap``, ISO times."""
    speed = F.when(F.col("speed") > cap, F.lit(cap)).otherwise(F.col("speed"))
    return rows.select(*columns, "pair_id", "seq", F.date_format(F.col("snapped"), D.ISO_FORMAT).alias("insert_time"), speed.alias("speed"))


def history_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Recorded speeds of catalog segments in a date range, capped at 85, ISO times, null speeds kept."""
    pl = _pl(spark, data_dir)
    rows = R.date_range(pl.clean, start, end)
    return _report_rows(rows, pl.params.report_speed_cap)


def report_documents(spark: SparkSession, data_dir: str, start=None, end=None, out_dir=None, run_label=None) -> DataFrame:
    """The history report as one nested JSON document per segment; written gzipped when ``out_dir`` is given."""
    pl = _pl(spark, data_dir)
    rows = R.date_range(pl.clean, start, end)
    report = _report_rows(rows, pl.params.report_speed_cap, "snapped")
    docs = D.report_documents(report, start, end)
    if out_dir is not None:
        D.write_documents(docs, out_dir, run_label or "report")
    return docs


def model_documents(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """The weekly profile as one keyed document per segment and weekday; written when ``out_dir`` is given."""
    docs = D.model_documents(_pl(spark, data_dir).profile())
    if out_dir is not None:
        docs.write.mode("overwrite").option("compression", "gzip").json(out_dir)
    return docs


def forecast_documents(spark: SparkSession, data_dir: str, as_of=None, out_dir=None) -> DataFrame:
    """One nested forecast document per catalog segment; written under a folder per run when ``out_dir`` is given."""
    pl = _pl(spark, data_dir, reuse=True)
    st = pl.live_forecast_stages(as_of)
    docs = D.forecast_documents(_bands_with_status(st), st["as_of"])
    if out_dir is not None:
        D.write_documents(docs, out_dir, st["as_of"].strftime("%Y%m%dT%H%M%S"))
    return docs


def _stream_start(pl: Pipeline, profile_end) -> datetime:
    """The last moment before ``profile_end``; by default the day of the earliest current payload begins there."""
    from analogcast.streaming.feed_state import on_time

    if profile_end is None:
        first = on_time(pl.snapshots)[0].agg(F.min("as_of")).first()[0]
        if first is None:
            raise ValueError("no valid current-feed snapshot to end the profile at")
        profile_end = first.replace(hour=0, minute=0, second=0, microsecond=0)
    return pl.resolve_as_of(profile_end) - timedelta(microseconds=1)


def stream_conditions(spark: SparkSession, data_dir: str, folder=None, profile_end=None, donor=None) -> DataFrame:
    """Six-hour live traffic score and current speed of every feed segment at every snapshot moment,
    maintained by a stream over the landed snapshots.

    All moments use one profile, from readings before ``profile_end`` (default: 00:00 of the earliest
    moment's day); segments without one use that of ``donor``. ``folder`` holds the stream's checkpoint,
    snapshot store and output (default: under the session's checkpoint folder), apart for each profile,
    so another profile starts anew.
    """
    from analogcast.streaming import feeds as S

    pl = _pl(spark, data_dir, reuse=True)
    known = _stream_start(pl, profile_end)
    profile = materialize(pl.full_profile(pl.profile(known), donor, known))
    folder = f"{folder or work_folder(spark, 'stream_conditions', data_dir)}/{known:%Y%m%dT%H%M%S}-{donor or 'busiest'}"
    return S.run_stream_conditions(spark, f"{data_dir.rstrip('/')}/feed_snapshots.parquet", profile, pl.weights, folder)


def _snapshot_forecasts(pl: Pipeline, moments: DataFrame, known: datetime) -> DataFrame:
    """Speed bands of each of ``moments`` from the payloads and readings up to it."""
    from analogcast.streaming.feed_state import conditions_at

    profile = pl.full_profile(pl.profile(known), as_of=known)
    return pl.forecasts_at(moments, materialize(conditions_at(moments, pl.snapshots, profile, pl.weights)), known)


def departure_advice(spark: SparkSession, data_dir: str, profile_end=None) -> DataFrame:
    """Minutes on every road for each departure of the next 24 hours, and the least within an hour of it.

    Speeds are the medians of the newest run of :func:`stream_forecasts`.
    """
    from analogcast.streaming.feed_state import on_time

    pl = _pl(spark, data_dir, reuse=True)
    newest = materialize(on_time(pl.snapshots)[0].agg(F.max("as_of").alias("as_of")))
    forecast = _snapshot_forecasts(pl, newest, _stream_start(pl, profile_end)).filter("status = 'ok'")
    return trip_minutes(forecast, pl.segments)


def stream_forecasts(spark: SparkSession, data_dir: str, folder=None, profile_end=None) -> DataFrame:
    """Forecast documents issued by a stream, one run for each landed current-feed snapshot.

    The snapshots of a micro-batch are forecast in one search, each from the readings up to its own moment and the
    payloads up to it that have landed. Runs are archived under ``<folder>/documents``; the result lists every archived document with
    its run. ``profile_end`` is that of :func:`stream_conditions`.
    """
    from analogcast.streaming import feeds as S

    pl = _pl(spark, data_dir, reuse=True)
    known = _stream_start(pl, profile_end)

    profile = materialize(pl.full_profile(pl.profile(known), as_of=known))

    def issue(moments: DataFrame, conditions: DataFrame) -> DataFrame:
        documents = D.forecast_documents(pl.forecasts_at(moments, conditions, known), F.col("as_of"), ("as_of", "pair_id"))
        return documents.select(F.date_format("as_of", "yyyyMMdd'T'HHmmss").alias("run"), "doc")

    folder = folder or work_folder(spark, "stream_forecasts", data_dir)
    return S.forecast_batches(spark, f"{data_dir.rstrip('/')}/feed_snapshots.parquet", folder, pl.weights, profile, issue)


def request_forecasts(spark: SparkSession, data_dir: str, archive_end=None) -> DataFrame:
    """Answer every submitted request as of its own moment.

    Live requests use the feeds and station pages up to their start, with their own days, filters and date range; typical
    requests their day and clock with scores zero. Both draw on readings before ``archive_end`` (default: 00:00 of the
    first such request's day), as :func:`live_forecast` does when given it. Report requests get the history report of
    their date range, or one row with status ``no_readings``. Rows carry ``request_id, mode, pair_id`` and either a
    forecast step (``status, horizon, ts`` and the speed bands) or a report row (``seq, insert_time, speed``). An invalid
    request gives one row with status ``invalid_request``.
    """
    pl = _pl(spark, data_dir, reuse=True)
    req = pl._keep(("requests",), lambda: resolve_scenarios(pl.table("forecast_requests")))
    reports = req.filter(F.col("mode") == "report")
    report_rows = _report_rows(Q.readings_in_ranges(pl.clean, reports), pl.params.report_speed_cap, "request_id", "mode")
    told = report_rows.withColumn("status", F.lit(None).cast("string"))
    empty = reports.join(report_rows.select("request_id").distinct(), "request_id", "left_anti").select("request_id", "mode", F.lit("no_readings").alias("status"))
    invalid = req.filter(F.col("mode") == "invalid").select("request_id", "mode", F.lit("invalid_request").alias("status"))
    told = told.unionByName(empty.unionByName(invalid), allowMissingColumns=True)
    known = Q.last_known(pl, req, archive_end)
    if known is None:
        return told
    forecasts = Q.answers(pl, req, known).select("request_id", "mode", "pair_id", "status", "horizon", "ts", *FORECAST_STATS)
    return forecasts.unionByName(told, allowMissingColumns=True)


def forecast_accuracy(spark: SparkSession, data_dir: str, archive_end=None) -> DataFrame:
    """How close the answers to live requests came to the speeds recorded afterwards, by filters and hour ahead.

    ``profile_error`` is what the plain weekly profile would have missed by. ``archive_end`` is that of
    :func:`request_forecasts`; all readings count as recorded speeds.
    """
    pl = _pl(spark, data_dir, reuse=True)
    live = pl._keep(("requests",), lambda: resolve_scenarios(pl.table("forecast_requests")).filter("mode = 'live'"))
    known = Q.last_known(pl, live, archive_end)
    if known is None:
        raise ValueError("no live request to measure")
    return Q.accuracy(Q.answers(pl, live, known), pl.clean)
