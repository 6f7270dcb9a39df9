"""Road count stations, typed with the archive's fill values for blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ("county", "community", "on_street", "from_street", "to_street", "approach", "at_street", "dir")

# Fill values of the count archive: text blanks become no_data, numeric blanks -999.
TEXT_FILL = "no_data"
NUMBER_FILL = -999

_SLASH_DATE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"


def road_volume_table(volumes: DataFrame) -> DataFrame:
    """One typed row per count station; ``M/D/YYYY`` dates become ``YYYYDOY`` ordinals."""
    text = [
        F.when(F.trim(F.col(c)).isNull() | (F.trim(F.col(c)) == ""), F.lit(TEXT_FILL))
        .otherwise(F.trim(F.col(c)))
        .alias(c)
        for c in TEXT_COLUMNS
    ]
    raw_date = F.col("latest_date")
    month = F.regexp_extract(raw_date, _SLASH_DATE, 1).try_cast("int")
    day = F.regexp_extract(raw_date, _SLASH_DATE, 2).try_cast("int")
    year = F.regexp_extract(raw_date, _SLASH_DATE, 3).try_cast("int")
    date = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    ordinal = F.when(
        raw_date.rlike(_SLASH_DATE) & date.isNotNull(),
        (F.year(date) * 1000 + F.dayofyear(date) - 1).cast("double"),
    )
    return volumes.select(
        F.col("loc_id").cast("long").alias("loc_id"),
        *text,
        F.coalesce(F.col("latitude"), F.lit(float(NUMBER_FILL))).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(float(NUMBER_FILL))).alias("longitude"),
        F.coalesce(F.col("latest").cast("long"), F.lit(NUMBER_FILL).cast("long")).alias("latest"),
        ordinal.alias("latest_ordinal"),
        raw_date.alias("latest_date_raw"),
    )
