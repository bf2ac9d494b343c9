"""Usage reports against plain single-machine versions, on the small and the odd tables and on made-up rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import ipaddress
import math
import re
from collections import Counter, defaultdict

import pytest
from logtide.operators import counts, day_summaries, networks
from logtide.sources import clustered
from logtide.workspace import fresh_workspace


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def cleansed(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/cleansed_records.parquet")


def plain_networks(clients):
    """Heavy networks of ``clients`` (one entry per row), longest first."""
    open_rows, found, total = [], {}, len(clients)
    for client in clients:
        try:
            open_rows.append(ipaddress.ip_address(client or ""))
        except ValueError:
            continue
    valid = list(open_rows)
    for lengths in zip(networks.IPV4_LENGTHS, networks.IPV6_LENGTHS):
        def of(address):
            return ipaddress.ip_network((address, lengths[address.version == 6]), strict=False)
        own, every = Counter(map(of, open_rows)), Counter(map(of, valid))
        heavy = {net for net, n in own.items() if n * 100 >= total}
        open_rows = [address for address in open_rows if of(address) not in heavy]
        found |= {f"{net.network_address.exploded}/{net.prefixlen}": (every[net], own[net], own[net] / total) for net in heavy}
    return found


def test_heavy_networks_of_odd_addresses(spark):
    # Made-up clients: spellings of one IPv6 address, a leading zero, a zone, and a block that is heavy only as a whole.
    clients = ["2001:DB8::1", "2001:db8:0:0::1", "::ffff:10.0.0.1", "010.0.0.1", "fe80::1%eth0", "", None, "10.9.9.9"]
    clients += [f"10.4.{i}.{i}" for i in range(150)] + ["NA"] * 60
    rows = networks.heavy_hitter_networks(spark.createDataFrame([(c,) for c in clients], "client_ip string")).collect()
    want = plain_networks([None if c and "%" in c else c for c in clients])
    assert {row.network: tuple(row)[1:] for row in rows} == want
    assert want["10.4.0.0/16"][0] == 150 and "10.0.0.0/8" not in want


def plain_stretches(counts, first=0):
    m, a = len(counts), sum(counts) / len(counts)
    s = math.sqrt(sum((x - a) ** 2 for x in counts) / m)
    strayed = [abs(m * sum(counts[:k]) - k * sum(counts)) for k in range(1, m)]
    if strayed and max(strayed) / m > 1.22 * s * math.sqrt(m):
        cut = strayed.index(max(strayed)) + 1
        return plain_stretches(counts[:cut], first) + plain_stretches(counts[cut:], first + cut)
    return [(first, first + m - 1)]


def test_day_summary_of_odd_sizes(spark):
    # Made-up rows: an empty address, sizes below zero, infinite and not a number.
    day = dt.datetime(2024, 3, 1)
    rows = [("", day, s) for s in (-2.0, -1.0, 0.0, 1e-9, 3.0, math.inf, math.nan, None)] + [(None, day + dt.timedelta(2), None)]
    report = day_summaries.date_range_report(day_summaries.summarise_days(spark.createDataFrame(rows, "client_ip string, datetime timestamp_ntz, size_in_kb double")))
    got = {(r.first_day.day, r.last_day.day): tuple(r)[2:] for r in report.collect()}
    assert got == {(1, 1): (8, 1.0, 1.0, 0.0, math.inf), (1, 3): (9, 1.0, 0.0, 0.0, math.inf), (3, 3): (1, 0.0, 0.0, None, None)}


def plain_templates(paths, most=30):
    so_far = {path: () for path in paths}
    for level in range(max(len(path.split("/")) for path in paths)):
        groups = defaultdict(set)
        for path, prefix in so_far.items():
            parts = path.split("/")
            if len(parts) > level:
                groups[len(parts), prefix].add(parts[level])
        for path, prefix in list(so_far.items()):
            parts = path.split("/")
            if len(parts) > level:
                so_far[path] = prefix + ("*" if len(groups[len(parts), prefix]) > most else parts[level],)
    return {path: "/".join(prefix) for path, prefix in so_far.items()}


def plain_site_paths(requests, per_mille=5):
    """Every frequent sequence by trying all extensions on every visit; ``requests`` are (client, second, section)."""
    visits, last = [], {}
    for client, second, section in sorted(set(requests)):
        if client not in last or second - last[client] > 1800:
            visits.append([])
        visits[-1].append((second, section))
        last[client] = second
    sections, found, level = {s for _, _, s in requests}, {}, [()]

    def follows(visit, path):
        end = -1
        for wanted in path:
            end = min((t for t, s in visit if s == wanted and t > end), default=None)
            if end is None:
                return False
        return True

    while level:
        counts = {(*path, s): sum(follows(visit, (*path, s)) for visit in visits) for path in level for s in sections}
        level = [path for path, n in counts.items() if n * 1000 >= per_mille * len(visits)]
        found |= {" > ".join(path): (len(path), counts[path], counts[path] / len(visits)) for path in level if len(path) > 1}
    return found


def test_clustered_files_skip_most_files(spark):
    # Made-up traffic: one client with a tenth of all rows, one busy hour, and rows without client or time.
    hour = "CASE WHEN id % 9 = 0 THEN 100 ELSE id * 7919 % 700 END"
    rows = spark.range(40_000).selectExpr(
        "id AS row_id",
        "CASE WHEN id % 10 = 3 THEN '10.0.0.1' WHEN id % 97 <> 5 THEN concat('10.1.', id * 31 % 40, '.', id * 17 % 250) END AS client_ip",
        f"CASE WHEN id % 89 <> 7 THEN timestamp_ntz '2024-03-01 00:00:00' + make_dt_interval(0, {hour}, 0, id % 3600) END AS datetime",
    )
    folder = fresh_workspace(spark, "tests").path("clustered")
    for _ in range(2):
        back = clustered.write_clustered(rows, folder)
    assert back.exceptAll(rows).isEmpty() and back.count() == 40_000
    files = spark.read.parquet(clustered.manifest_of(folder)).collect()
    assert len(files) == clustered.FILES and max(f.n_rows for f in files) <= 2 * 40_000 / len(files)
    for client in ("10.0.0.1", "10.1.7.7", "10.1.39.113"):
        assert clustered.files_for(spark, folder, client=client).count() < len(files) / 2
    for at in (dt.datetime(2024, 3, 5, 4), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 20, 5)):
        assert clustered.files_for(spark, folder, hour=at).count() < len(files) / 2
        want = rows.where(f"date_trunc('hour', datetime) = timestamp_ntz '{at}' AND client_ip = '10.0.0.1'").count()
        assert clustered.look_up(spark, folder, client="10.0.0.1", hour=at).count() == want


def test_empty_address_is_one_client(spark):
    rows = [("", dt.datetime(2024, 3, 1)), ("10.0.0.1", dt.datetime(2024, 3, 1)), (None, dt.datetime(2024, 3, 2))]
    found = counts.approx_distinct_clients_per_hour(spark.createDataFrame(rows, "client_ip string, datetime timestamp_ntz"))
    assert {(row.day_hour, row.n_clients_est) for row in found.collect()} == {("2024-03-01 0", 2.0), ("2024-03-02 0", 0.0)}
