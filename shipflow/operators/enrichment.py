"""Weather enrichment from recorded lookups by rounded customer coordinate.

Lookups are expensive external calls, so each distinct rounded coordinate
is looked up once and every response is recorded. These operators work on
the recording: they parse bodies, pick the latest response per coordinate,
list coordinates that need a new request, and join the results onto the
deliveries.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions.columns import round_half_even_6
from shipflow.operators.nearby import nearest
from shipflow.operators.sequencing import number_by_line
from shipflow.schema import LINE_ORDER, WEATHER_BODY_SCHEMA
from shipflow.session import materialize
from shipflow.sources.tables import path_exists, write_rows

COORD = ["lat", "lon"]


def rounded_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add lat/lon: the coordinate rounded half to even at 6 decimals."""
    return df.withColumns({"lat": round_half_even_6(lat), "lon": round_half_even_6(lon)})


def distinct_coordinates(df: DataFrame) -> DataFrame:
    """Distinct non-NULL rounded pairs with the number of rows carrying each."""
    return (
        rounded_coordinates(df)
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(*COORD)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def parse_weather_body(body: str = "body"):
    """Struct of the body parsed as a JSON object, NULL when it does not parse."""
    return F.from_json(F.col(body), WEATHER_BODY_SCHEMA, {"mode": "PERMISSIVE"})


def body_parses(body: str = "body"):
    """True when the body is a complete JSON object."""
    return F.coalesce(F.json_object_keys(F.col(body)).isNotNull(), F.lit(False))


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """Temperature, humidity and condition of every recorded response.

    Only a 200 response whose body parses yields values; a missing field or
    an empty weather array gives NULL for that value alone.
    """
    parsed = responses.withColumns({"_p": parse_weather_body(), "parsed": body_parses()})
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("parsed")
    return parsed.select(
        "request_id",
        "lat",
        "lon",
        F.when(ok, F.col("_p.main.temp")).alias("temp"),
        F.when(ok, F.col("_p.main.humidity")).alias("humidity"),
        F.when(ok, F.get(F.col("_p.weather"), 0).getField("main")).alias("condition"),
        F.col("parsed"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per coordinate: the latest response (ties to the larger request_id) and attempts.

    ``max_by`` is aggregated partially on the map side, so a coordinate
    requested many times costs one row per task in the shuffle.
    """
    latest = F.max_by(
        F.struct("request_id", "http_status", "body"),
        F.struct("requested_at", "request_id"),
    )
    return (
        responses.groupBy(*COORD)
        .agg(latest.alias("_r"), F.count(F.lit(1)).alias("attempts"))
        .select(*COORD, "_r.request_id", "_r.http_status", "_r.body", "attempts")
    )


def resolve_lookups(coords: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per needed coordinate with its latest response, if any."""
    latest = latest_responses(responses).withColumn("fetched", F.lit(True))
    return coords.select(*COORD).join(latest, COORD, "left").withColumns(
        {
            "fetched": F.coalesce(F.col("fetched"), F.lit(False)),
            "ok": F.coalesce(F.col("http_status") == 200, F.lit(False)) & body_parses(),
        }
    )


def latest_weather_lookup(coords: DataFrame, responses: DataFrame) -> DataFrame:
    return resolve_lookups(coords, responses).select(
        *COORD, "fetched", "request_id", F.col("http_status").cast("int"), "ok"
    )


def failed_lookup_retries(coords: DataFrame, responses: DataFrame) -> DataFrame:
    """Needed coordinates without a usable result, with the reason."""
    r = resolve_lookups(coords, responses)
    reason = (
        F.when(~F.col("fetched"), F.lit("never_requested"))
        .when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("ok"), F.lit("bad_body"))
    )
    return (
        r.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            *COORD,
            "reason",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("http_status").cast("int").alias("last_status"),
        )
    )


def with_reading(responses: DataFrame) -> DataFrame:
    """Responses with temp, humidity and weather, NULL unless the status is 200 and the body parses."""
    parsed = responses.withColumns({"_p": parse_weather_body(), "_ok": F.coalesce(F.col("http_status") == 200, F.lit(False)) & body_parses()})
    values = {"temp": F.col("_p.main.temp"), "humidity": F.col("_p.main.humidity"), "weather": F.get(F.col("_p.weather"), 0).getField("main")}
    return parsed.withColumns({name: F.when(F.col("_ok"), value) for name, value in values.items()}).drop("_p", "_ok")


def weather_lookup_table(responses: DataFrame) -> DataFrame:
    """Per recorded coordinate: temp, humidity, weather from the latest response."""
    return with_reading(latest_responses(responses)).select(*COORD, "temp", "humidity", "weather")


def enrich_with_weather(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join temp, humidity and weather by rounded coordinate.

    ``lookup`` has one row per coordinate, so the join keeps one row per
    delivery. It grows with distinct coordinates, not with deliveries; the
    planner broadcasts it when small and sort-merges otherwise, and adaptive
    execution splits a coordinate shared by a heavy account.
    """
    keyed = rounded_coordinates(cleaned)
    return keyed.join(lookup, COORD, "left").drop(*COORD).select(*cleaned.columns, "temp", "humidity", "weather")


def fill_from_nearby(coords: DataFrame, responses: DataFrame, max_km: float = 100.0) -> DataFrame:
    """A reading for each coordinate: its own, else that of the nearest coordinate that has one within `max_km`.

    A reading is usable if it has a temperature. Returns lat, lon, source
    ('own', 'nearby' or 'none'), from_lat, from_lon, distance_km, temp,
    humidity and weather; the last six are NULL for 'none'.
    """
    readings = weather_lookup_table(responses).filter(F.col("temp").isNotNull()).withColumnsRenamed({"lat": "from_lat", "lon": "from_lon"})
    readings = materialize(readings, "readings")
    needed = coords.select(*COORD).distinct()
    own = readings.select(F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon"), "from_lat", "from_lon", F.lit(0.0).alias("distance_km"))
    lacking = needed.join(own, COORD, "left_anti")
    sources = own.withColumn("source", F.lit("own")).unionByName(nearest(lacking, readings, max_km).withColumn("source", F.lit("nearby")))
    out = needed.join(sources, COORD, "left").join(readings, ["from_lat", "from_lon"], "left")
    columns = [*COORD, F.coalesce("source", F.lit("none")).alias("source"), "from_lat", "from_lon", "distance_km", "temp", "humidity", "weather"]
    return out.select(*columns)


Fetcher = Callable[[dict, int], tuple[int | None, str | None]]

_DEALT_AT_ONCE = 1000  # batches


@dataclass(frozen=True)
class Pace:
    """How fast a service may be asked. Times are in seconds."""

    batch: int = 50
    at_once: int = 5  # requests over the whole job
    attempts: int = 3  # for each place, repeated only after a failure
    timeout: float = 10.0
    pause: float = 1.0  # between batches
    backoff: float = 1.0  # before the first repeat, twice as long before the next


def _asked(places: list[dict], fetch: Fetcher, pace: Pace) -> Iterator[tuple[int, int | None, str | None]]:
    """Requests made, last status and body for each place, one request at a time."""
    waiting = ThreadPoolExecutor(pace.attempts * max(len(places), 1))  # a request given up on keeps its thread
    for place in places:
        for attempt in range(1, pace.attempts + 1):
            try:
                status, body = waiting.submit(fetch, place, attempt).result(pace.timeout)
            except Exception:  # a service's errors are failures to repeat; their text may hold its key
                status, body = None, None
            if status == 200 and _is_object(body):
                break
            if attempt < pace.attempts:
                time.sleep(pace.backoff * 2 ** (attempt - 1))
        yield attempt, status, body
    waiting.shutdown(wait=False, cancel_futures=True)


def _is_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


def fetch_lookups(places: DataFrame, fetch: Fetcher, store: str, pace: Pace = Pace()) -> DataFrame:
    """Ask a service for each place, at a bounded pace, in batches that are stored one by one.

    `places` has lat, lon, and place (1, 2, ... in the order to ask); `fetch`
    gets a row as a dict and the number of the attempt, and returns a status
    and a body. It runs in the tasks, in several threads, where it finds its
    own key, so that none is stored. Each batch is complete in the folder
    `store` before the next starts, and a later run goes on with the first one
    that isn't. Returns lat, lon, batch, attempts, http_status and body.
    """
    spark = places.sparkSession
    columns = "lat double, lon double, batch bigint, attempts int, http_status int, body string"
    schema = T.StructType.fromDDL(columns)
    last = places.agg(F.max("place")).first()[0] or 0
    names = [f"batch={k:09d}" for k in range(1, -(-last // pace.batch) + 1)]

    def ask(rows: Iterator[tuple[int, dict]]) -> Iterator[tuple]:
        due = [place for _, place in rows]
        shares = [due[i :: pace.at_once] for i in range(pace.at_once)]
        with ThreadPoolExecutor(pace.at_once) as asking:
            for share, answers in zip(shares, asking.map(lambda share: list(_asked(share, fetch, pace)), shares)):
                for place, answer in zip(share, answers):
                    yield (place["lat"], place["lon"], (place["place"] - 1) // pace.batch + 1, *answer)

    waiting = [k for k, name in enumerate(names) if not path_exists(spark, f"{store}/{name}/_SUCCESS")]
    for start in range(0, len(waiting), _DEALT_AT_ONCE):
        # Many batches are dealt out together, one partition each, so that none has to look through all places.
        some = waiting[start : start + _DEALT_AT_ONCE]
        due = places.filter(F.col("place").between(some[0] * pace.batch + 1, (some[-1] + 1) * pace.batch))
        keyed = due.rdd.map(lambda row: ((row["place"] - 1) // pace.batch, row.asDict(recursive=True)))
        dealt = keyed.partitionBy(some[-1] - some[0] + 1, lambda k, first=some[0]: k - first).mapPartitions(ask)
        for k in some:
            found = spark.sparkContext.runJob(dealt, list, [k - some[0]])  # one batch of rows
            write_rows(spark, f"{store}/{names[k]}", found, schema)
            if k + 1 < len(names):
                time.sleep(pace.pause)
    return spark.read.schema(columns).parquet(*[f"{store}/{n}" for n in names]) if names else spark.createDataFrame([], columns)


def places_to_ask(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The coordinates of the lines that no stored response has, numbered from 1 by the first line that has them."""
    known = rounded_coordinates(lines).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    first = known.groupBy(*COORD).agg(F.min(F.struct(*LINE_ORDER)).alias("first")).select(*COORD, "first.*")
    if stored is not None:
        first = first.join(stored.select(*COORD).distinct(), COORD, "left_anti")
    return number_by_line(first, name="place").select(*COORD, F.col("place").cast("bigint"))
