"""What people's stays say about places: routes taken again and again, and how
central a place is in everyone's movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.session import scratch_path


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def day_sequences(placed: DataFrame) -> DataFrame:
    """``user_id, day, visited``: the places of :func:`places.with_places`
    that a user visited on a day, in order. Stays in no place are left out,
    and a place several times in a row counts once."""
    stay = F.struct("arrive", "leave", "lat", F.concat_ws(":", "cell_lat", "cell_lon").alias("place"))
    days = placed.where(F.col("cell_lat").isNotNull()).groupBy("user_id", F.to_date("arrive").alias("day")).agg(
        F.transform(F.array_sort(F.collect_list(stay)), lambda s: s["place"]).alias("all"))
    return days.select("user_id", "day", F.filter(
        "all", lambda place, i: (i == 0) | (place != F.get("all", i - 1))).alias("visited"))


def frequent_routes(placed: DataFrame, min_days: int = 3) -> DataFrame:
    """``route, places, days, users``: every sequence of two or more places
    that at least ``min_days`` user-days follow, with other places in between
    or without. ``route`` joins them by ``>``.

    Routes grow by one place at a time. Each day that follows a route keeps
    what it visited after the route's earliest end, so it is counted once per
    route, and only routes frequent enough grow on.
    """
    following = day_sequences(placed).select("user_id", "day", F.lit("").alias("route"), F.col("visited").alias("rest"))
    found, length = [], 0
    while True:
        length += 1
        longer = _stored(following.select("*", F.explode(F.array_distinct("rest")).alias("place")).select(
            "user_id", "day", F.concat_ws(">", F.nullif("route", F.lit("")), "place").alias("route"),
            F.expr("slice(rest, array_position(rest, place) + 1, size(rest))").alias("rest")), "routes")
        often = _stored(longer.groupBy("route", "user_id").count().groupBy("route").agg(
            F.lit(length).alias("places"), F.sum("count").alias("days"), F.count(F.lit(1)).alias("users"))
            .where(F.col("days") >= min_days), "frequent")
        if length > 1 or often.isEmpty():
            found.append(often)
        if often.isEmpty():
            break
        following = longer.join(often, "route", "left_semi")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


#: Steps that one plan takes before its result is stored.
STEPS = 10


def place_importance(places: DataFrame, flows: DataFrame, follow: float = 0.85,
                     tolerance: float = 1e-8) -> DataFrame:
    """``cell_lat, cell_lon, score``: the share of time that someone spends at
    each place who goes on for ever from place to place. With the probability
    ``follow`` they go where people go from there, each way as likely as its
    share of the moves; otherwise, and from places that nobody leaves, they
    jump to any place. Scores add up to 1.

    A score is the sum of what arrives after 0, 1, 2, ... steps since the last
    jump. Steps go on until what is still under way is below ``tolerance`` of
    the whole.
    """
    nodes = places.select(F.struct("cell_lat", "cell_lon").alias("place"))
    moves = flows.select(F.struct(F.col("from_cell_lat").alias("cell_lat"), F.col("from_cell_lon").alias("cell_lon")).alias("place"),
                         F.struct(F.col("to_cell_lat").alias("cell_lat"), F.col("to_cell_lon").alias("cell_lon")).alias("to"),
                         "moves")
    leaving = moves.groupBy("place").agg(F.sum("moves").alias("all"))
    # A place also passes on to itself what has arrived there so far.
    links = _stored(moves.join(leaving, "place").select(
        "place", "to", (follow * F.col("moves") / F.col("all")).alias("share"), F.lit(0.0).alias("kept")).unionByName(
        nodes.select("place", F.col("place").alias("to"), F.lit(0.0).alias("share"), F.lit(1.0).alias("kept"))), "links")
    state = nodes.select("place", F.lit(1.0).alias("moving"), F.lit(1.0).alias("arrived"))
    while True:
        for _ in range(STEPS):
            going = F.col("share") * F.col("moving")
            state = state.join(links, "place").groupBy(F.col("to").alias("place")).agg(
                F.sum(going).alias("moving"), F.sum(going + F.col("kept") * F.col("arrived")).alias("arrived"))
        state = _stored(state, "ranks")
        moving, arrived = state.agg(F.sum("moving"), F.sum("arrived")).first()
        if not moving or moving <= tolerance * arrived:
            break
    return state.select("place.*", (F.col("arrived") / F.lit(arrived or 1.0)).alias("score"))
