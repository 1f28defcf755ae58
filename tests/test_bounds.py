"""Jobs without exact reference SQL, checked against their stated bounds and laws."""

import pandas as pd
from pyspark.sql import functions as F

from marketlake.functions.convert import route_of
from marketlake.plans import orders, traffic, weblog
from marketlake.sources.tables import read_table


def test_access_log_export_round_trip(spark, data_root, scratch):
    raw = read_table(spark, str(data_root / "odd"), "access_log")
    out = traffic.export_access_log(raw, str(scratch / "export"))
    pairs = out.toPandas()
    assert len(pairs) == weblog.requests(raw).count()
    same_offset = pairs[pairs.log.str.contains(r"\+0000\] ") & pairs.log.str.match(r"^\S+ - ")]
    assert len(same_offset) > 0 and (same_offset.log == same_offset.rendered).all()
    written = spark.read.text(str(scratch / "export")).withColumnRenamed("value", "line") \
        .withColumn("file_name", F.lit("export"))
    again = weblog.log_fields(written).drop("file_name", "line")
    first = weblog.log_fields(raw).drop("file_name", "line")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_quantiles_meet_rank_bound(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = read_table(spark, str(data_root / folder), "b2b_order")
        values = sorted(r.total for r in table.select("id", "total").distinct().collect())
        n = len(values)
        for r in orders.approx_order_total_quantiles(table).collect():
            ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
            assert ranks, r
            assert min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitter_bounds(spark, data_root):
    reqs = weblog.read_requests(spark, str(data_root / "sf0.01"))
    counts = reqs.groupBy(route_of("path").alias("route")).count().toPandas()
    total = counts["count"].sum()
    exact = dict(zip(counts.route, counts["count"]))
    got = dict(traffic.heavy_hitter_routes(reqs).collect())
    for route, n in exact.items():
        if n >= 0.01 * total:
            assert route in got
    for route, est in got.items():
        assert exact[route] >= 0.005 * total
        assert abs(est - exact[route]) <= 0.001 * total


def test_late_lines_and_new_ips_agree_with_pandas(spark, data_root):
    reqs = weblog.read_requests(spark, str(data_root / "odd"), keep=("file_name",)).toPandas()
    late = traffic.late_log_lines(weblog.read_requests(spark, str(data_root / "odd"),
                                                       keep=("file_name",))).toPandas()
    day = pd.to_datetime(reqs.file_name.str.extract(r"access_log_(\d{8})")[0], format="%Y%m%d")
    reqs["late"] = reqs.date_time < day
    want = reqs.groupby("file_name").late.sum()
    got = late.set_index("file_name").late_lines
    assert (want.sort_index() == got.sort_index()).all()
