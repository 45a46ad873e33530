"""Who was logged in at an address when a request came from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.operators.ranking import global_row_number


def _levels(length: str) -> Column:
    """Exponents of all block sizes that fit into ``length`` numbers."""
    return F.explode(F.expr(f"sequence(0, length(bin({length})) - 1)")).alias("level")


def latest_logins(logins: DataFrame) -> DataFrame:
    """``(client_ip, ts, client_id)``: who had logged in last of those logged in from ``ts`` on.

    There is a row for each time at which someone logs in or out at the
    address; it holds until the next one, and its client is null if nobody is
    logged in. Of logins at the same time the greatest ``login_id`` counts. A
    login that ends before it begins covers nothing.

    The times are numbered by address, so that a login covers a run of numbers.
    Each run is cut into aligned blocks of 1, 2, 4, ... numbers, and a block
    keeps its latest login only. A time then looks up the few blocks around it
    instead of all logins that overlap there.
    """
    logins = logins.where("logout_ts is null or logout_ts > login_ts")
    times = logins.select("client_ip", F.explode(F.array("login_ts", "logout_ts")).alias("ts")).where("ts is not null")
    places = global_row_number(times.distinct(), ["client_ip", "ts"], "place").checkpoint()
    addresses = places.groupBy("client_ip").agg((F.max("place") + 1).alias("end"), F.count(F.lit(1)).alias("times"))
    runs = (logins.join(places.toDF("client_ip", "login_ts", "first"), ["client_ip", "login_ts"])
            .join(places.toDF("client_ip", "logout_ts", "until"), ["client_ip", "logout_ts"], "left")
            .join(addresses, "client_ip")
            .select(F.struct("login_ts", "login_id", "client_id").alias("login"), "first",
                    F.coalesce("until", "end").alias("until")))
    # Of the blocks inside a run, those at its two ends that no larger block inside it holds.
    ends = runs.select("*", _levels("until - first")).selectExpr(
        "login", "level", "shiftright(first + shiftleft(1L, level) - 1, level) as low", "shiftright(until, level) as high")
    blocks = (ends.where("low < high")
              .select("login", "level", F.explode(F.expr("array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null))")).alias("block"))
              .where("block is not null").groupBy("level", "block").agg(F.max("login").alias("login")))
    around = places.join(addresses, "client_ip").select("client_ip", "ts", "place", _levels("times")).withColumn(
        "block", F.expr("shiftright(place, level)"))
    return around.join(blocks, ["level", "block"], "left").groupBy("client_ip", "ts").agg(
        F.max("login")["client_id"].alias("client_id"))


def attribute_requests(log: DataFrame, logins: DataFrame) -> DataFrame:
    """``(request_id, client_id, requested_file, ts)``: each request of ``log`` with the client logged in at its address.

    ``log`` has ``request_id``, ``client_ip``, ``requested_file`` and ``ts``.
    The client is null where nobody was logged in. Requests are ordered hour by
    hour, and an hour begins with the last change before it. One address with
    very many requests is so spread over tasks.
    """
    changes = latest_logins(logins).select("client_ip", "ts", F.struct("ts", "client_id").alias("_change"))
    rows = log.select("request_id", "client_ip", "requested_file", "ts").unionByName(changes, allowMissingColumns=True)
    rows = rows.withColumn("_hour", F.date_trunc("hour", "ts"))
    earlier = Window.partitionBy("client_ip").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("client_ip", "_hour").agg(F.max("_change").alias("_last")).select(
        "client_ip", "_hour", F.max("_last").over(earlier).alias("_before"))
    # A range includes changes at the very time of a request.
    so_far = Window.partitionBy("client_ip", "_hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_now", F.max("_change").over(so_far)).where("_change is null")
            .join(hours, ["client_ip", "_hour"])
            .select("request_id", F.coalesce("_now", "_before")["client_id"].alias("client_id"), "requested_file", "ts"))
