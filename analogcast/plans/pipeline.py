"""Shared building blocks of the end-to-end jobs over one folder of tables.

A :class:`Pipeline` reads each landed table once and exposes the derived
frames (clean readings, profile, features, live conditions) lazily, so jobs
that need the same intermediate share one logical plan and Spark can reuse
its exchanges.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.config import DEFAULT_PARAMS, FORECAST_STATS, SLOTS_PER_DAY, ForecastParams
from analogcast.functions.timegrid import from_wall_seconds, tick_of, wall_seconds, week_slot_of_tick
from analogcast.operators import analogs as A
from analogcast.operators import conditions as C
from analogcast.operators import forecast as FC
from analogcast.operators import profile as P
from analogcast.operators.features import attach_residual, build_features, load_weights, number_rows
from analogcast.operators.stations import station_assignment
from analogcast.sources import feeds, readings, station_pages, weather_archive
from analogcast.sources.catalog import default_station_code
from analogcast.sources.requests import class_days
from analogcast.session import checkpoint_dir, divide_shuffles, file_version, materialize, work_folder
from analogcast.sources.reading_store import ReadingStore
from analogcast.sources.tables import read_table


def _scalar(df: DataFrame, col: str):
    row = df.select(col).first()
    return None if row is None else row[0]


def moment_tick(ts: datetime) -> int:
    """Five-minute tick of a Python moment, halves up (as :func:`tick_of` on a column)."""
    epoch = datetime(1970, 1, 1)
    return (int((ts - epoch).total_seconds()) + 150) // 300


def moment_week_slot(ts: datetime) -> int:
    return (moment_tick(ts) + 864) % 2016


class Pipeline:
    """Lazily derived frames of the forecaster over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, params: ForecastParams = DEFAULT_PARAMS, reuse: bool = False):
        """With ``reuse`` readings come from the reading store, for jobs that read them many times (profile, features,
        ceilings, donor choice): only lines that landed since the last job are parsed, and profiles are made from stored
        counts. Without a checkpoint folder they are cleaned once for the job."""
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        self.reuse = reuse
        self._kept: dict = {}
        divide_shuffles(spark)

    def _keep(self, key, build) -> DataFrame:
        """Materialize an intermediate once per pipeline (see :func:`materialize`)."""
        if key not in self._kept:
            self._kept[key] = materialize(build())
        return self._kept[key]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # ---- readings and profile -------------------------------------------------
    @cached_property
    def raw_readings(self) -> DataFrame:
        return self.table("readings")

    @cached_property
    def segments(self) -> DataFrame:
        return self.table("segments")

    @cached_property
    def cleaned(self) -> readings.CleanReadings:
        return readings.clean_readings(self.raw_readings, self.segments)

    def reading_store(self, folder: str | None = None) -> ReadingStore:
        """The stored readings, after all lines that landed since were taken in.

        The default folder is named after the archive; a table landed as one file gets a new one when it is replaced.
        """
        landed = f"{self.data_dir.rstrip('/')}/readings.parquet"
        folder = folder or work_folder(self.spark, "readings", f"{landed} {file_version(self.spark, landed)}")
        return ReadingStore(self.spark, folder).take_in(landed)

    @cached_property
    def store(self) -> ReadingStore | None:
        return self.reading_store() if self.reuse and checkpoint_dir(self.spark) else None

    @property
    def clean(self) -> DataFrame:
        if self.store:
            return self.store.clean.join(self.segments.select("pair_id").distinct(), "pair_id", "left_semi").select(*readings.CLEAN_COLUMNS)
        if self.reuse:
            return self._keep(("clean",), lambda: self.cleaned.clean)
        return self.cleaned.clean

    def profile(self, as_of=None) -> DataFrame:
        """Weekly profile from readings up to ``as_of``; small (2,016 rows per segment), kept once."""
        if self.store:
            return self._keep(("profile", as_of), lambda: self.store.profile(self.segments, as_of, self.params))
        return self._keep(("profile", as_of), lambda: P.build_weekly_profile(self.clean, as_of, self.params))

    @cached_property
    def weights(self) -> list[float]:
        return load_weights(self.table("decay_weights"), self.params.memory)

    # ---- stations and weather -------------------------------------------------
    @cached_property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def default_code(self):
        return _scalar(default_station_code(self.stations), "default_code")

    def assignment(self, default_code=None, only=None) -> DataFrame:
        code = default_code if default_code is not None else self.default_code
        return station_assignment(self.segments, self.stations, code, only)

    @cached_property
    def archive(self) -> weather_archive.MergedArchive:
        return weather_archive.merge_station_archive(self.table("weather_files"))

    @cached_property
    def weather_reports(self) -> DataFrame:
        return weather_archive.weather_reports(self.archive.reports)

    @cached_property
    def hourly(self) -> DataFrame:
        return weather_archive.hourly_weather(self.weather_reports)

    def features(self, as_of=None) -> DataFrame:
        """Feature table; with ``as_of`` the profile only uses readings up to it."""
        return self._keep(
            ("features", as_of),
            lambda: build_features(
                self.clean, self.profile(as_of), self.assignment(), self.hourly, self.weights, self.params
            ),
        )

    def history(self, as_of, start=None, end=None) -> DataFrame:
        """Feature rows between ``start`` and ``end`` that were known at ``as_of``, numbered anew.

        They are the analogs and what followed them.
        """
        last = as_of if end is None else min(as_of, end)
        return self._keep(("history", as_of, start, last), lambda: number_rows(readings.date_range(self.features(as_of).drop("row_no"), start, last, "ts"), self.params))

    # ---- live feeds -----------------------------------------------------------
    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("feed_snapshots")

    @cached_property
    def current(self) -> feeds.FeedRows:
        return feeds.current_snapshots(self.snapshots)

    @cached_property
    def current_rows(self) -> feeds.FeedRows:
        return feeds.current_feed_rows(self.snapshots)

    @cached_property
    def recent(self) -> feeds.FeedRows:
        return feeds.recent_snapshots(self.snapshots)

    @cached_property
    def recent_keys(self) -> DataFrame:
        return feeds.recent_keys(self.recent.rows)

    @cached_property
    def recent_rows(self) -> feeds.FeedRows:
        return feeds.recent_feed_rows(self.snapshots)

    @cached_property
    def latest_moment(self) -> datetime | None:
        """The newest ``lastUpdated`` of a valid current snapshot: the default scoring moment."""
        return _scalar(self.current.rows.agg(F.max("as_of").alias("m")), "m")

    def resolve_as_of(self, as_of) -> datetime:
        if as_of is None:
            as_of = self.latest_moment
        if as_of is None:
            raise ValueError("no valid current-feed snapshot to take the moment from")
        if isinstance(as_of, str):
            as_of = datetime.fromisoformat(as_of)
        return as_of

    def feed_pair_ids(self) -> DataFrame:
        """Every segment named in any valid snapshot of either feed."""
        cur = self.current_rows.rows.select("pair_id")
        rec = self.recent_keys.select("pair_id")
        return cur.unionByName(rec).distinct()

    def donor(self, as_of=None):
        """The busiest segment of the readings up to ``as_of``."""
        if ("donor", as_of) not in self._kept:
            clean = self.clean if as_of is None else self.clean.filter(F.col("snapped") <= F.lit(as_of).cast("timestamp_ntz"))
            self._kept["donor", as_of] = _scalar(P.busiest_profiled_segment(clean), "donor")
        return self._kept["donor", as_of]

    def borrowed(self, profile: DataFrame, donor=None, as_of=None, segments: DataFrame | None = None) -> DataFrame:
        """Donor profiles for those of ``segments`` (default: all that any feed names) without one."""
        segments = self.feed_pair_ids() if segments is None else segments
        return P.borrow_profiles(profile, segments, donor if donor is not None else self.donor(as_of))

    def full_profile(self, profile: DataFrame, donor=None, as_of=None, segments: DataFrame | None = None) -> DataFrame:
        return profile.unionByName(self.borrowed(profile, donor, as_of, segments))

    def live_speeds(self, as_of, profile: DataFrame, known=None) -> tuple[DataFrame, DataFrame]:
        """Current speeds, and traffic scores, of the segments in the recent feed.

        Only the two payloads that count at ``as_of`` are expanded. A recent one is dated by its newest value, so no
        later speed has a part in the scores. The donor of missing profiles comes from readings up to ``known``.
        """
        dated = self.recent.rows.withColumn("start", feeds.recent_time(F.col("start")))
        moment = self._keep(("moment", as_of), lambda: C.moments_for(as_of, self.current.rows, dated))
        used = [i for row in moment.select("current_id", "recent_id").take(1) for i in row if i is not None]
        payloads = self.snapshots.filter(F.col("snapshot_id").isin(used))
        keys = feeds.recent_keys(feeds.recent_snapshots(payloads).rows)
        full = self.full_profile(profile, as_of=known or as_of, segments=keys)
        speeds = C.resolve_current_speeds(moment, feeds.current_feed_rows(payloads).rows, keys, full)
        return speeds, C.live_traffic_scores(speeds, keys, full, self.weights)

    def current_speeds(self, as_of, profile: DataFrame) -> DataFrame:
        return self.live_speeds(as_of, profile)[0]

    def traffic_scores(self, as_of, profile: DataFrame) -> DataFrame:
        return self.live_speeds(as_of, profile)[1]

    def page_reports(self, as_of) -> DataFrame:
        return station_pages.page_reports(self.table("station_pages"), as_of)

    def weather_sequence(self, as_of) -> DataFrame:
        return C.recent_weather_sequence(self.page_reports(as_of), as_of, self.params.memory)

    def station_scores(self, as_of) -> DataFrame:
        return C.station_weather_scores(self.weather_sequence(as_of), self.weights, self.params)

    def weather_scores(self, as_of) -> DataFrame:
        return C.segment_weather_scores(self.station_scores(as_of), self.assignment())

    def live_conditions(self, as_of, profile: DataFrame, known=None) -> DataFrame:
        """One row per segment of the latest recent feed: both scores and the current speed."""
        speeds, traffic = self.live_speeds(as_of, profile, known)
        weather = self.weather_scores(as_of).select("pair_id", "weather_score")
        return (
            speeds.select("as_of", "pair_id", F.col("speed").alias("current_speed"))
            .join(traffic, ["as_of", "pair_id"], "left")
            .join(weather, "pair_id", "left")
            .select(
                "pair_id",
                "as_of",
                "traffic_score",
                F.coalesce(F.col("weather_score"), F.lit(0.0)).alias("weather_score"),
                "current_speed",
            )
        )

    # ---- forecasting ----------------------------------------------------------
    def live_scenario(
        self,
        as_of,
        conditions: DataFrame,
        days=None,
        start=None,
        end=None,
        radius_minutes=None,
        scenario_id: int = 0,
    ) -> DataFrame:
        """Conditions frame of one live scenario at ``as_of`` (see :mod:`analogcast.operators.analogs`)."""
        ws = moment_week_slot(as_of)
        dow = ws // SLOTS_PER_DAY
        days = list(days) if days is not None else [dow]
        cls = [5, 6] if all(d >= 5 for d in days) else [0, 1, 2, 3, 4]
        radius = (
            F.lit(int(radius_minutes)) if radius_minutes is not None else A.severity_radius(F.col("weather_score"), self.params)
        )
        return conditions.select(
            F.lit(scenario_id).alias("scenario_id"),
            "pair_id",
            "traffic_score",
            "weather_score",
            "current_speed",
            F.lit(ws).alias("target_week_slot"),
            F.array(*[F.lit(int(d)) for d in days]).alias("days"),
            F.array(*[F.lit(int(d)) for d in cls]).alias("class_days"),
            radius.alias("radius_minutes"),
            F.lit(start).cast("timestamp_ntz").alias("start_ts"),
            F.lit(end).cast("timestamp_ntz").alias("end_ts"),
            F.lit(moment_tick(as_of)).cast("long").alias("forecast_tick"),
            F.lit(ws).alias("baseline_week_slot"),
        )

    def forecast(
        self,
        scenario: DataFrame,
        features: DataFrame,
        profile: DataFrame,
        ceilings: DataFrame,
        borrow: bool = True,
        as_of=None,
    ) -> dict[str, DataFrame]:
        """Every stage of the analog forecast for a conditions frame.

        With ``borrow`` the baseline also covers live-feed segments without a
        profile, through the donor's profile.
        """
        p = self.params
        history, cands, levelled, relaxed, chosen = A.search_analogs(features, scenario, p)
        futures = (A.analog_futures if p.step == "row" else A.timed_futures)(chosen, features, p.horizon)
        quant = FC.horizon_quantiles(futures, relaxed, p.horizon)
        starts = scenario.select(*A.KEYS, F.col("forecast_tick").alias("start_tick"), "baseline_week_slot")
        if borrow:
            profile = self.full_profile(profile, as_of=as_of, segments=scenario)
        base = FC.baseline_ahead(starts, profile, p.horizon)
        blended = FC.blend_forecast(quant, base, ceilings, scenario, p)
        spread = FC.spread_percentiles(blended, base, p)
        return {
            "history": history,
            "candidates": cands,
            "levelled": levelled,
            "relaxed": relaxed,
            "analogs": chosen,
            "futures": futures,
            "quantiles": quant,
            "baseline": base,
            "blended": blended,
            "bands": spread,
        }

    def live_forecast_stages(
        self, as_of=None, use_weather: bool = True, use_traffic: bool = True, days=None, start=None, end=None, known=None, conditions=None
    ) -> dict:
        """Every stage of the live forecast; analogs come from weekdays ``days`` (default: today's) between ``start`` and ``end``.

        History, profile and ceilings come from readings up to ``known``, by default ``as_of``. ``conditions`` replaces
        those of the live feeds: ``pair_id, traffic_score, weather_score, current_speed``.
        """
        as_of = self.resolve_as_of(as_of)
        known = as_of if known is None else min(known, as_of)
        profile = self.profile(known)
        features = self.history(known, start, end)
        ceilings = P.segment_ceilings(self.clean, self.segments, known, self.params.ceiling_fill)
        conds = conditions if conditions is not None else self._keep(("conditions", as_of, known), lambda: self.live_conditions(as_of, profile, known))
        if self.params.traffic_measure == "residual":
            features = features.withColumn("traffic_score", F.coalesce("residual", F.lit(0.0)))
            if conditions is None:
                conds = self._present_residuals(conds, profile, as_of)
        filters = {"use_weather": F.lit(use_weather), "use_traffic": F.lit(use_traffic)}
        scenario = self.live_scenario(as_of, conds, days).withColumns(filters)
        stages = self.forecast(scenario, features, profile, ceilings, as_of=known)
        stages.update(as_of=as_of, profile=profile, features=features, conditions=conds, scenario=scenario, ceilings=ceilings)
        catalog = self.segments.select("pair_id").distinct().withColumn("scenario_id", F.lit(0))
        stages["coverage"] = FC.forecast_coverage(catalog, scenario, stages["relaxed"])
        return stages

    def _present_residuals(self, conditions: DataFrame, profile: DataFrame, as_of) -> DataFrame:
        """``conditions`` with the current speed's distance from the profile median as traffic score."""
        full = self.full_profile(profile, as_of=as_of, segments=conditions)
        usual = P.with_week_slot(full).filter(F.col("week_slot") == moment_week_slot(as_of)).select("pair_id", F.col("p50").alias("_usual"))
        score = F.coalesce(F.col("current_speed") - F.col("_usual"), F.lit(0.0))
        return conditions.join(usual, "pair_id", "left").withColumn("traffic_score", score).drop("_usual")

    def weather_at(self, moments: DataFrame) -> DataFrame:
        """``as_of, pair_id, weather_score`` of every segment whose station has reports, at many moments."""
        pages = C.pages_in_use(self.table("station_pages"), moments)
        # Read by several steps, each of which would else have the pages' parsing in its plan.
        reports = materialize(station_pages.page_reports(pages, F.col("station_code.as_of")))
        sequence = C.recent_weather_sequence(reports, F.col("station_code.as_of"), self.params.memory)
        scores = C.station_weather_scores(sequence, self.weights, self.params).select("station_code.as_of", "station_code.station_code", "weather_score")
        return self.assignment().select("pair_id", "station_code").join(scores, "station_code").select("as_of", "pair_id", "weather_score")

    def forecasts_at(self, moments: DataFrame, conditions: DataFrame, known: datetime) -> DataFrame:
        """Live forecasts of many moments in one search: ``as_of, pair_id, status, horizon, ts`` and the speed bands.

        ``conditions`` has a row per moment and live segment (``as_of, pair_id, traffic_score, current_speed``). Each
        of the ``moments`` is a scenario whose history ends there. Profile and ceilings come from readings up to ``known``.
        """
        weather = self.weather_at(moments)
        tick = tick_of(F.col("as_of"))
        slot = week_slot_of_tick(tick)
        scenario = materialize(
            conditions.join(weather, ["as_of", "pair_id"], "left")
            .withColumn("weather_score", F.coalesce("weather_score", F.lit(0.0)))
            .withColumn("days", F.array(F.floor(slot / SLOTS_PER_DAY).cast("int")))
            .select(
                wall_seconds(F.col("as_of")).alias("scenario_id"),
                "pair_id",
                "traffic_score",
                "weather_score",
                "current_speed",
                slot.alias("target_week_slot"),
                "days",
                class_days(F.col("days")).alias("class_days"),
                A.severity_radius(F.col("weather_score"), self.params).alias("radius_minutes"),
                F.lit(None).cast("timestamp_ntz").alias("start_ts"),
                F.col("as_of").alias("end_ts"),
                tick.alias("forecast_tick"),
                slot.alias("baseline_week_slot"),
            )
        )
        ceilings = P.segment_ceilings(self.clean, self.segments, known, self.params.ceiling_fill)
        st = self.forecast(scenario, self.features(known), self.profile(known), ceilings, as_of=known)
        # One status for each catalog segment and moment.
        wanted = self.segments.select("pair_id").distinct().crossJoin(moments.select(wall_seconds(F.col("as_of")).alias("scenario_id")))
        bands = st["bands"].join(st["baseline"].select(*A.KEYS, "horizon", "ts"), [*A.KEYS, "horizon"])
        answers = FC.forecast_coverage(wanted, scenario, st["relaxed"]).join(bands, A.KEYS, "left")
        return answers.select(from_wall_seconds(F.col("scenario_id")).alias("as_of"), "pair_id", "status", "horizon", "ts", *FORECAST_STATS)

    def typical_scenario(self, profile: DataFrame, days, baseline_dow: int, start: datetime, scenario_id: int = 0) -> DataFrame:
        """Conditions of a typical-day outlook: both scores zero, radius zero, current speed the profile median.

        ``start`` gives the clock time (snapped to the grid) and the dates of the
        forecast steps; the baseline and the analogs' slot come from ``baseline_dow``.
        """
        days = [int(d) for d in days]
        cls = [5, 6] if all(d >= 5 for d in days) else [0, 1, 2, 3, 4]
        slot = moment_week_slot(start) % SLOTS_PER_DAY
        ws = int(baseline_dow) * SLOTS_PER_DAY + slot
        med = P.with_week_slot(profile).filter(F.col("week_slot") == ws)
        return med.select(
            F.lit(scenario_id).alias("scenario_id"),
            "pair_id",
            F.lit(0.0).alias("traffic_score"),
            F.lit(0.0).alias("weather_score"),
            F.col("p50").alias("current_speed"),
            F.lit(ws).alias("target_week_slot"),
            F.array(*[F.lit(d) for d in days]).alias("days"),
            F.array(*[F.lit(d) for d in cls]).alias("class_days"),
            F.lit(0).alias("radius_minutes"),
            F.lit(None).cast("timestamp_ntz").alias("start_ts"),
            F.lit(None).cast("timestamp_ntz").alias("end_ts"),
            F.lit(moment_tick(start)).cast("long").alias("forecast_tick"),
            F.lit(ws).alias("baseline_week_slot"),
        )

    @cached_property
    def latest_reading(self) -> datetime | None:
        """Snapped time of the newest clean reading."""
        return _scalar(self.clean.agg(F.max("snapped").alias("m")), "m")

    def typical_stages(self, days, baseline_dow: int, start: datetime) -> dict:
        """Every stage of a typical-day outlook over all history."""
        profile = self.profile()
        # Both filters are off, so neither weather nor memories are needed.
        unscored = {"traffic_score": F.lit(0.0), "weather_score": F.lit(0.0)}
        features = self._keep(("residuals",), lambda: attach_residual(number_rows(self.clean, self.params), profile).withColumns(unscored))
        ceilings = P.segment_ceilings(self.clean, self.segments, None, self.params.ceiling_fill)
        scenario = self.typical_scenario(profile, days, baseline_dow, start)
        scenario = scenario.withColumns({"use_weather": F.lit(False), "use_traffic": F.lit(False)})
        stages = self.forecast(scenario, features, profile, ceilings, borrow=False)
        catalog = self.segments.select("pair_id").distinct().withColumn("scenario_id", F.lit(0))
        coverage = FC.forecast_coverage(catalog, scenario, stages["relaxed"])
        stages["coverage"] = coverage.withColumn(
            "status", F.when(F.col("status") == "no_live_data", F.lit("insufficient_history")).otherwise(F.col("status"))
        )
        stages.update(profile=profile, features=features, scenario=scenario, ceilings=ceilings)
        return stages
