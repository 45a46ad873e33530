import ipaddress
import random
from collections import Counter

from pyspark.sql import functions as F

from webloom.operators import networks as nw
from webloom.plans import clients

ODD = ["1.2.3.4", "01.2.3.4", "1.2.3", "1.2.3.256", "1.2.3.4 ", "1.2.3.4\n", "", None, "::", "::1", "1::", ":::", "1:::2", ":1::",
       "fd00:33C4::8b60", "FD00:33c4:0:0:0:0:0:8B60", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "1::2::3",
       "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "12345::", "g::", "host", "1:2:3:4:5:6:7:8:9", "::1.2.3.400"]


def bits(address):
    try:
        ip = ipaddress.ip_address(address)
    except ValueError:
        return None
    return f"{ip.version}{int(ip):0{ip.max_prefixlen}b}"


def plain_fill(rows, least):
    """What ``fill_countries`` returns, by trying every network around each address."""
    known = [(bits(ip), c.strip()) for _, ip, c in rows if c and c.strip() and bits(ip)]
    for key, ip, country in rows:
        if country and country.strip():
            continue
        own, found = bits(ip), (None, None, 0)
        for length in range(len(own) - 1, -1, -1) if own else ():
            inside = Counter(c for b, c in known if b[: length + 1] == own[: length + 1])
            if inside.total() >= least:
                found = (min(inside, key=lambda c: (-inside[c], c)), length, inside.total())
                break
        yield key, ip, *found


def test_addresses_are_read_by_value(spark):
    rows = spark.createDataFrame([(ip,) for ip in ODD], "ip string").select("ip", nw.address_bits(F.col("ip"))).collect()
    assert [tuple(r) for r in rows] == [(ip, bits(ip)) for ip in ODD]


def test_countries_match_a_plain_search_of_networks(spark):
    rnd = random.Random(3)
    ips = [f"10.{rnd.choice([1, 1, 1, 2, 200])}.{rnd.randint(0, 3)}.{rnd.randint(0, 255)}" for _ in range(150)]
    ips += [f"fd00:{rnd.randint(0, 2)}::{rnd.randint(0, 40):x}" for _ in range(60)] + ODD
    rows = [(i, ip, rnd.choice(["Chile", " Chile", "Peru\t", "peru", None, " "])) for i, ip in enumerate(ips)]
    rows += rows[:20]
    frame = spark.createDataFrame(rows, "ip_id long, client_ip string, country string")
    for least in (1, 5):
        assert Counter(map(tuple, nw.fill_countries(frame, least).collect())) == Counter(plain_fill(rows, least))
    assert nw.fill_countries(frame.limit(0)).count() == 0


def test_networks_tell_more_than_the_most_frequent_country(spark, sf001, scratch):
    filled = clients.fill_client_countries(spark, sf001, scratch)
    assert filled.columns == ["ip_id", "client_ip", "country", "prefix_length", "known_addresses"] and filled.count() > 0
    report = spark.read.parquet(scratch + "/accuracy").first()
    assert report["held_out"] > 50 and report["accuracy"] > report["majority_accuracy"] + 0.1
