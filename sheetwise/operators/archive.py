"""Jobs over the archive of stop visits: sheets archived twice, conflicting claims on vehicles, travel and stay times.

A visit lasts from its arrival to its departure, which is on the next day when it is an earlier clock time. Texts that are no
clock time count as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sheetwise.functions import clock
from sheetwise.plans.groups import connected

SHEET = ["driver_name", "source_image"]


def sheets(visits: DataFrame) -> DataFrame:
    """Each driver's sheet with the distinct ``stops`` that are fully known."""
    stop = ["log_date", "location", "arrival_time"]
    return visits.dropna(subset=[*SHEET, *stop]).groupBy(*SHEET).agg(F.collect_set(F.struct(*stop)).alias("stops"))


def resubmitted_sheets(visits: DataFrame) -> DataFrame:
    """Pairs of one driver's sheets that have at least half of their stops in common.

    Sheets meet at the stops they share, so only those with a stop in common are ever compared.
    """
    each = sheets(visits).select(*SHEET, F.size("stops").alias("n"), F.explode("stops").alias("stop"))
    other = each.select("driver_name", "stop", F.col("source_image").alias("image_b"), F.col("n").alias("n_b"))
    shared = (each.join(other, ["driver_name", "stop"]).filter(F.col("source_image") < F.col("image_b"))
              .groupBy("driver_name", F.col("source_image").alias("image_a"), "image_b", "n", "n_b")
              .agg(F.count(F.lit(1)).alias("shared")))
    total = F.col("n") + F.col("n_b") - F.col("shared")
    return shared.filter(2 * F.col("shared") >= total).select("driver_name", "image_a", "image_b", "shared",
                                                              (F.col("shared") / total).alias("similarity"))


# Reference SQL (DuckDB dialect) of resubmitted_sheets over a table named archived_visits.
RESUBMITTED_SHEETS_SQL = """
WITH s AS (SELECT DISTINCT driver_name d, source_image i, log_date, location, arrival_time FROM archived_visits
           WHERE driver_name IS NOT NULL AND source_image IS NOT NULL AND log_date IS NOT NULL AND location IS NOT NULL
             AND arrival_time IS NOT NULL),
n AS (SELECT d, i, count(*) n FROM s GROUP BY ALL),
p AS (SELECT a.d, a.i x, b.i y, count(*) shared FROM s a JOIN s b USING (d, log_date, location, arrival_time)
      WHERE a.i < b.i GROUP BY ALL)
SELECT p.d AS driver_name, x AS image_a, y AS image_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM p JOIN n a ON a.d = p.d AND a.i = x JOIN n b ON b.d = p.d AND b.i = y WHERE shared / (a.n + b.n - shared) >= 0.5
"""


def mark_repeated_sheets(visits: DataFrame) -> DataFrame:
    """All visits with ``kept_image``: for those of a sheet that another one stands for, the image of that other one.

    Sheets connected by pairs form a group, for which the one with the most stops stands, the smallest image among equals.
    """
    pairs = resubmitted_sheets(visits)
    groups = connected(pairs.select(F.struct("driver_name", F.col("image_a").alias("source_image")).alias("a"),
                                    F.struct("driver_name", F.col("image_b").alias("source_image")).alias("b")))
    members = (groups.select("node.*", "group").join(sheets(visits), SHEET)
               .select(*SHEET, "group", F.struct((-F.size("stops")).alias("stops"), "source_image").alias("rank")))
    best = members.groupBy("group").agg(F.min("rank").alias("best"))
    replaced = (members.join(best, "group").filter(F.col("rank") != F.col("best"))
                .select(*SHEET, F.col("best.source_image").alias("kept_image")))
    return visits.join(replaced, SHEET, "left").select(*visits.columns, "kept_image")


def vehicle_conflicts(visits: DataFrame) -> DataFrame:
    """Pairs of trips by different drivers, on different sheets, that claim one vehicle at the same time.

    Trips meet on the days they cover; a pair counts on the day its overlap begins, so it is found once.
    """
    day, arrival = F.col("log_date"), F.col("arrival_time")
    known = visits.dropna(subset=[*SHEET, "vehicle_id", "log_date"]).filter(F.col("driver_name") != "Unknown Driver")
    stays = known.select("vehicle_id", *SHEET, clock.moment(day, arrival).alias("start"),
                         clock.end_moment(day, arrival, F.col("departure_time")).alias("end")).dropna(subset=["start"])
    trips = stays.groupBy("vehicle_id", *SHEET).agg(F.min("start").alias("start"),
                                                    F.max(F.greatest("start", "end")).alias("end"))
    daily = trips.withColumn("day", F.explode(F.sequence(clock.day_of(F.col("start")), clock.day_of(F.col("end")))))
    a, b = [daily.select("vehicle_id", "day", F.col("source_image").alias(f"image_{x}"), F.col("driver_name").alias(f"driver_{x}"),
                         F.col("start").alias(f"start_{x}"), F.col("end").alias(f"end_{x}")) for x in "ab"]
    begin, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return (a.join(b, ["vehicle_id", "day"])
            .filter((F.col("image_a") < F.col("image_b")) & (F.col("driver_a") != F.col("driver_b")) & (begin < end)
                    & (F.col("day") == clock.day_of(begin)))
            .select("vehicle_id", "image_a", "driver_a", "image_b", "driver_b", "day", ((end - begin) / 60).alias("minutes")))


# What the SQL below has in common: visits with arrival and departure as timestamps.
_STAYS_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(arrival_time, '([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
                          THEN log_date + try_cast(arrival_time AS TIME) END AS arr,
                  CASE WHEN regexp_full_match(departure_time, '([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
                       THEN log_date + try_cast(departure_time AS TIME) END AS d FROM archived_visits),
v AS (SELECT *, CASE WHEN d < arr THEN d + INTERVAL 1 DAY WHEN arr IS NOT NULL THEN d END AS dep FROM t)"""

# Reference SQL (DuckDB dialect) of vehicle_conflicts over a table named archived_visits.
VEHICLE_CONFLICTS_SQL = _STAYS_SQL + """,
trips AS (SELECT vehicle_id v, source_image i, driver_name n, min(arr) s, max(greatest(arr, dep)) e FROM v
          WHERE arr IS NOT NULL AND vehicle_id IS NOT NULL AND source_image IS NOT NULL AND driver_name <> 'Unknown Driver'
          GROUP BY ALL)
SELECT a.v AS vehicle_id, a.i AS image_a, a.n AS driver_a, b.i AS image_b, b.n AS driver_b,
       CAST(greatest(a.s, b.s) AS DATE) AS day, epoch(least(a.e, b.e) - greatest(a.s, b.s)) / 60 AS minutes
FROM trips a JOIN trips b ON a.v = b.v AND a.i < b.i AND a.n <> b.n AND greatest(a.s, b.s) < least(a.e, b.e)
"""


def leg_travel_times(visits: DataFrame) -> DataFrame:
    """The number of legs and their exact median minutes for each pair of places visited one after the other."""
    after = Window.partitionBy("source_image").orderBy("visit_sequence", "visit_id")
    day, arrival = F.col("log_date"), F.col("arrival_time")
    stops = visits.filter(F.col("source_image").isNotNull()).select(
        "source_image", "visit_sequence", "visit_id", F.col("location").alias("from_location"),
        clock.moment(day, arrival).alias("arrived"), clock.end_moment(day, arrival, F.col("departure_time")).alias("left"))
    legs = stops.select("from_location", F.lead("from_location").over(after).alias("to_location"),
                        ((F.lead("arrived").over(after) - F.col("left")) / 60).alias("minutes"))
    return (legs.dropna().filter("minutes >= 0").groupBy("from_location", "to_location")
            .agg(F.count(F.lit(1)).alias("legs"), F.median("minutes").alias("median_minutes")))


# Reference SQL (DuckDB dialect) of leg_travel_times over a table named archived_visits.
LEG_TRAVEL_TIMES_SQL = _STAYS_SQL + """,
legs AS (SELECT location a, lead(location) OVER w b, epoch(lead(arr) OVER w - dep) / 60 m FROM v WHERE source_image IS NOT NULL
         WINDOW w AS (PARTITION BY source_image ORDER BY visit_sequence NULLS FIRST, visit_id NULLS FIRST))
SELECT a AS from_location, b AS to_location, count(*) AS legs, median(m) AS median_minutes FROM legs
WHERE a IS NOT NULL AND b IS NOT NULL AND m >= 0 GROUP BY ALL
"""


def timed_visits(visits: DataFrame) -> DataFrame:
    """All visits with their ``minutes`` and whether they are ``overnight``; both are null if a time is missing."""
    day, arrival, departure = F.col("log_date"), F.col("arrival_time"), F.col("departure_time")
    stay = clock.end_moment(day, arrival, departure) - clock.moment(day, arrival)
    return visits.withColumns({"minutes": stay / 60,
                               "overnight": clock.moment(day, departure) < clock.moment(day, arrival)})


def visit_durations(timed: DataFrame) -> DataFrame:
    """Visits, those with a duration, those that end on the next day and the minutes of all, per driver and day."""
    return timed.dropna(subset=["driver_name", "log_date"]).groupBy("driver_name", "log_date").agg(
        F.count(F.lit(1)).alias("visits"), F.count("minutes").alias("timed_visits"),
        F.count_if("overnight").alias("overnight_visits"), (F.sum(F.round(F.col("minutes") * 60)) / 60).alias("minutes"))


# Reference SQL (DuckDB dialect) of visit_durations over a table named archived_visits.
VISIT_DURATIONS_SQL = _STAYS_SQL + """
SELECT driver_name, log_date, count(*) AS visits, count(dep) AS timed_visits, count(*) FILTER (d < arr) AS overnight_visits,
       sum(epoch(dep - arr)) / 60 AS minutes
FROM v WHERE driver_name IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL
"""


def driver_hours(entries: DataFrame) -> DataFrame:
    """Hours that each driver worked per calendar day; time that several shifts cover counts once.

    Shifts are cut at midnight. In order of their start, each part adds the time after the latest end before it.
    """
    day, start, end = F.col("log_date"), F.col("start_time"), F.col("end_time")
    shifts = entries.filter(F.col("driver_name") != "Unknown Driver").select(
        "driver_name", clock.moment(day, start).alias("start"), clock.end_moment(day, start, end).alias("end"))
    midnight = (F.floor(F.col("start") / clock.DAY) + 1) * clock.DAY
    parts = F.array(F.struct(F.col("start").alias("s"), F.least("end", midnight).alias("e")),
                    F.struct(midnight.alias("s"), F.col("end").alias("e")))
    parts = shifts.dropna().select("driver_name", F.inline(parts)).filter("s < e").distinct().withColumn("day", clock.day_of(F.col("s")))
    before = Window.partitionBy("driver_name", "day").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("e") - F.greatest("s", F.max("e").over(before)))
    return parts.withColumn("new", new).groupBy("driver_name", "day").agg((F.sum("new") / 3600).alias("hours"))
