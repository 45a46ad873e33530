"""Countries of addresses, from the known addresses of the same network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.functions.text import strip_unicode_space

MIN_KNOWN = 5
# Networks with prefixes of up to this many bits: there are fewer than 2**14 in
# both address families, so they fit a broadcast whatever the table's size.
SHORT_PREFIX = 12

_BYTE = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z"


def _ipv4_hex(address: Column) -> list[Column]:
    """The four bytes that end ``address``, two hex digits each."""
    return [F.lpad(F.hex(F.regexp_extract(address, _IPV4, n).try_cast("int")), 2, "0") for n in range(1, 5)]


def address_bits(address: Column) -> Column:
    """An address as text: ``4`` and 32 binary digits, or ``6`` and 128; null if it is not valid.

    All spellings of an IPv6 address give the same digits: upper or lower case,
    shortened zeros, and an IPv4 address at the end.
    """
    a, b, c, d = _ipv4_hex(address)
    in_groups = F.concat(F.regexp_replace(address, _IPV4, ""), a, b, F.lit(":"), c, d)
    plain = F.when(address.rlike(f":{_IPV4}"), in_groups).otherwise(address)
    halves = F.split(plain, "::", -1)
    groups = lambda half: F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":", -1))
    left, right = groups(F.get(halves, 0)), groups(F.coalesce(F.get(halves, 1), F.lit("")))
    missing = 8 - F.size(left) - F.size(right)
    shortened = F.size(halves) == 2
    valid = (F.forall(F.concat(left, right), lambda group: group.rlike(r"^[0-9A-Fa-f]{1,4}\z"))
             & ((shortened & (missing >= 1)) | ((F.size(halves) == 1) & (missing == 0))))
    zeros = F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0)))
    digits = F.array_join(F.transform(F.concat(left, zeros, right), lambda group: F.lpad(group, 4, "0")), "")
    binary = lambda hexa, size: F.lpad(F.conv(hexa, 16, 2), size, "0")
    return (F.when(address.rlike(f"^{_IPV4}"), F.concat(F.lit("4"), binary(F.concat(a, b, c, d), 32)))
            .when(valid, F.concat(F.lit("6"), binary(F.substring(digits, 1, 16), 64), binary(F.substring(digits, 17, 16), 64))))


def _networks_around(rows: DataFrame) -> DataFrame:
    """Each row of ``rows`` once for every network around its address (``bits``), by ``prefix_length``."""
    return rows.withColumn("prefix_length", F.explode(F.sequence(F.lit(0), F.length("bits") - 1))).withColumn(
        "network", F.expr("substring(bits, 1, prefix_length + 1)"))


def network_countries(known: DataFrame, min_known: int = MIN_KNOWN) -> DataFrame:
    """``(network, prefix_length, country, known_addresses)`` of networks with enough ``known`` rows.

    ``known`` has ``bits`` and ``country``. The most frequent country of a
    network is its country; of equally frequent ones, the first by code points.
    """
    counted = known.groupBy("bits", "country").agg(F.count(F.lit(1)).alias("n"))
    per_country = _networks_around(counted).groupBy("network", "prefix_length", "country").agg(F.sum("n").alias("n"))
    return (per_country.groupBy("network", "prefix_length")
            .agg(F.min_by("country", F.struct(-F.col("n"), F.col("country"))).alias("country"),
                 F.sum("n").alias("known_addresses"))
            .where(F.col("known_addresses") >= min_known))


def countries_by_network(addresses: DataFrame, known: DataFrame, min_known: int = MIN_KNOWN) -> DataFrame:
    """Add ``country``, ``prefix_length`` and ``known_addresses`` to ``addresses`` (with ``bits``).

    The smallest network around an address that holds at least ``min_known``
    rows of ``known`` decides. Without one, country and length are null.
    """
    networks = network_countries(known, min_known)
    around = _networks_around(addresses.select("bits").where("bits is not null").distinct()).drop("prefix_length")
    # Nearly every address meets the short prefixes, which would gather in a few tasks of a shuffled join.
    short, long = F.length("network") <= SHORT_PREFIX + 1, F.length("network") > SHORT_PREFIX + 1
    met = around.where(short).join(F.broadcast(networks.where(short)), "network").unionByName(
        around.where(long).join(networks.where(long), "network"))
    nearest = met.groupBy("bits").agg(F.max_by(
        F.struct("country", "prefix_length", "known_addresses"), "prefix_length").alias("nearest"))
    return addresses.join(nearest, "bits", "left").select(
        *addresses.columns, "nearest.country", F.col("nearest.prefix_length").cast("int").alias("prefix_length"),
        F.coalesce("nearest.known_addresses", F.lit(0)).alias("known_addresses"))


def _with_bits(ips: DataFrame) -> DataFrame:
    return ips.select("ip_id", "client_ip", address_bits(F.col("client_ip")).alias("bits"),
                      F.nullif(strip_unicode_space(F.col("country")), F.lit("")).alias("known_country"))


def _known(rows: DataFrame) -> DataFrame:
    return rows.where("known_country is not null and bits is not null").select(
        "ip_id", "bits", F.col("known_country").alias("country"))


def fill_countries(ips: DataFrame, min_known: int = MIN_KNOWN) -> DataFrame:
    """A country for every row of ``ips`` (``ip_id``, ``client_ip``, ``country``) whose country is null or blank."""
    rows = _with_bits(ips)
    return countries_by_network(rows.where("known_country is null").drop("known_country"), _known(rows), min_known).drop("bits")


def network_accuracy(ips: DataFrame, min_known: int = MIN_KNOWN, folds: int = 5) -> DataFrame:
    """How well networks tell the country of known addresses that are held out.

    One row: ``held_out`` rows, share ``accuracy`` told rightly, and share
    ``majority_accuracy`` that the most frequent country alone would get. One
    address in ``folds`` is held out, with all its rows.
    """
    rows = _known(_with_bits(ips))
    is_test = F.pmod(F.xxhash64("bits"), F.lit(folds)) == 0
    train, test = rows.where(~is_test), rows.where(is_test).withColumnRenamed("country", "true_country")
    most = train.groupBy("country").agg(F.count(F.lit(1)).alias("n")).agg(
        F.min_by("country", F.struct(-F.col("n"), F.col("country"))).alias("most_frequent"))
    share = lambda guess: F.avg(F.coalesce(guess == F.col("true_country"), F.lit(False)).cast("double"))
    return countries_by_network(test, train, min_known).join(F.broadcast(most)).agg(
        F.count(F.lit(1)).alias("held_out"), share(F.col("country")).alias("accuracy"),
        share(F.col("most_frequent")).alias("majority_accuracy"))
