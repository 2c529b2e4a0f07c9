"""Fitness recordings packed as parallel arrays: per-workout series
features, pooled per-sport statistics and a two-level sample.

Series features are higher-order array functions evaluated inside each row.
Pooled statistics explode the samples and take exact percentiles from
distributed positions, so a sport holding most samples is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import array_mean
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.ranking import positions_within_groups, uniform_key
from tessera.sources.tables import read_table

PERCENTILES = [0.25, 0.5, 0.75, 0.95]
EARTH_RADIUS_KM = 6371.0


def series_features(workouts: DataFrame, shift_hours: int = 0) -> DataFrame:
    ts = F.col("timestamp")
    n = F.size(ts)
    first = F.element_at(ts, 1)
    gaps = F.when(n == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(F.sequence(F.lit(2), n), lambda i: F.element_at(ts, i) - F.element_at(ts, i - 1)))
    return workouts.where(ts.isNotNull() & (n > 0)).select(
        "id", F.hour(F.timestamp_seconds(first + shift_hours * 3600)).alias("start_hour"),
        ((F.array_max(ts) - F.array_min(ts)) / 60.0).alias("duration_min"),
        gaps.alias("gaps"), F.transform(ts, lambda x: x - first).alias("offsets"))


def series_group_stats(workouts: DataFrame, key: str = "sport", series: str = "heart_rate") -> DataFrame:
    samples = workouts.select(key, F.explode(series).alias("v")).where(F.col("v").isNotNull())
    basic = samples.groupBy(key).agg(
        F.count(F.lit(1)).alias("samples"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"))
    q = exact_quantiles(samples, [key], "v", PERCENTILES)
    wide = q.groupBy(key).pivot("probability", PERCENTILES).agg(F.first("value"))
    names = {p: f"p{int(round(p * 100))}" for p in PERCENTILES}
    wide = wide.select(key, *[F.col(f"`{p}`").alias(names[p]) for p in PERCENTILES])
    out = basic.join(wide, key)
    one = F.col("samples") == 1
    return out.select(key, "samples", "min", "max", "mean",
                      F.when(one, F.lit(None).cast("double")).otherwise(F.col("stddev")).alias("stddev"),
                      *names.values())


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance of two points with ``latitude`` and ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(b["longitude"] - a["longitude"]) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _sum_of_steps(values: str, step) -> Column:
    """The sum of ``step(previous, next)`` along an array; 0 with fewer than two values."""
    steps = F.greatest(F.size(values) - 1, F.lit(0))
    moved = F.zip_with(F.slice(values, 1, steps), F.slice(values, 2, steps), step)
    return F.coalesce(F.aggregate(moved, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))


def workout_summary(workouts: DataFrame) -> DataFrame:
    """Distance, duration, speed, climb and mean heart rate of each workout.
    Points without a place or height are skipped and their neighbours joined; a
    heart rate of 0 means no signal."""
    located = F.filter(F.arrays_zip("latitude", "longitude"), lambda p: p["latitude"].isNotNull() & p["longitude"].isNotNull())
    series = workouts.select("id", "user_id", "sport", "timestamp", located.alias("points"),
                             F.filter("altitude", lambda x: x.isNotNull()).alias("heights"),
                             F.filter("heart_rate", lambda x: x != 0).alias("beats"))
    measured = series.select("id", "user_id", "sport", _sum_of_steps("points", great_circle_km).alias("distance_km"),
                             ((F.array_max("timestamp") - F.array_min("timestamp")) / 60.0).alias("duration_min"),
                             _sum_of_steps("heights", lambda a, b: F.greatest(b - a, F.lit(0.0))).alias("ascent"),
                             array_mean("beats").alias("avg_heart_rate"))
    speed = F.when(F.col("duration_min") > 0, F.col("distance_km") / (F.col("duration_min") / 60))
    return measured.select("id", "user_id", "sport", "distance_km", "duration_min", speed.alias("avg_speed_kmh"), "ascent", "avg_heart_rate")


def sample_per_group(workouts: DataFrame, n: int = 10, m: int = 2, seed: int = 7) -> DataFrame:
    """At most ``n`` users per sport, then at most ``m`` workouts per chosen
    user, drawn by seeded hashes; both levels use distributed positions."""
    users = workouts.select("sport", "user_id").distinct().withColumn("_u", uniform_key(seed, "sport", "user_id"))
    chosen = positions_within_groups(users, ["sport"], ["_u", "user_id"], "_p").where(F.col("_p") < n)
    picked = workouts.select("id", "user_id", "sport").join(chosen.select("sport", "user_id"), ["sport", "user_id"])
    ranked = positions_within_groups(picked.withColumn("_w", uniform_key(seed, "id")), ["sport", "user_id"],
                                     ["_w", "id"], "_q")
    return ranked.where(F.col("_q") < m).select("id", "user_id", "sport")


def _workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workouts")


def workout_series_features_job(spark, data_dir):
    return series_features(_workouts(spark, data_dir))


def workout_summary_job(spark, data_dir):
    return workout_summary(_workouts(spark, data_dir))


def workout_series_stats_job(spark, data_dir):
    return series_group_stats(_workouts(spark, data_dir))


def workout_sample_per_group_job(spark, data_dir):
    return sample_per_group(_workouts(spark, data_dir))


WORKOUT_SERIES_STATS_SQL = """
WITH s AS (SELECT sport, unnest(heart_rate) AS v FROM workouts)
SELECT sport, count(v) AS samples, min(v) AS min, max(v) AS max, avg(v) AS mean,
       CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS stddev,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.95) AS p95
FROM s WHERE v IS NOT NULL GROUP BY sport
"""

WORKOUT_SERIES_FEATURES_SQL = """
SELECT id, CAST(hour(to_timestamp(timestamp[1])) AS INTEGER) AS start_hour,
       (list_max(timestamp) - list_min(timestamp)) / 60.0 AS duration_min,
       CASE WHEN len(timestamp) = 1 THEN [0::BIGINT]
            ELSE list_transform(range(2, len(timestamp) + 1), lambda i: timestamp[i] - timestamp[i - 1]) END AS gaps,
       list_transform(timestamp, lambda x: x - timestamp[1]) AS offsets
FROM workouts WHERE timestamp IS NOT NULL AND len(timestamp) > 0
"""

WORKOUT_SUMMARY_SQL = """
WITH s AS (
  SELECT id, user_id, sport, (list_max(timestamp) - list_min(timestamp)) / 60.0 AS duration_min,
         list_filter(range(1, len(latitude) + 1), lambda i: latitude[i] IS NOT NULL AND longitude[i] IS NOT NULL) AS places,
         latitude, longitude, list_filter(altitude, lambda x: x IS NOT NULL) AS h,
         list_filter(heart_rate, lambda x: x IS NOT NULL AND x <> 0) AS beats
  FROM workouts),
m AS (
  SELECT *, coalesce(list_sum(list_transform(range(2, len(places) + 1), lambda i: 2 * 6371 * asin(sqrt(least(1,
              pow(sin(radians(latitude[places[i]] - latitude[places[i - 1]]) / 2), 2)
              + cos(radians(latitude[places[i]])) * cos(radians(latitude[places[i - 1]]))
                * pow(sin(radians(longitude[places[i]] - longitude[places[i - 1]]) / 2), 2)))))), 0) AS distance_km
  FROM s)
SELECT id, user_id, sport, distance_km, duration_min,
       CASE WHEN duration_min > 0 THEN distance_km / (duration_min / 60) END AS avg_speed_kmh,
       coalesce(list_sum(list_transform(range(2, len(h) + 1), lambda i: greatest(h[i] - h[i - 1], 0))), 0) AS ascent,
       list_avg(beats) AS avg_heart_rate
FROM m
"""
