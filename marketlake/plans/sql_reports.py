"""Reports written as Spark SQL: any query text over the lake tables, and the best sellers.

:func:`sql_report` runs a caller's text, which sees the lake tables under the shop's names
(``order``, ``sales``, ``product`` and so on) and takes its parameters as values.

The best-sellers text is equivalent to :func:`marketlake.plans.reports.popular_products_by_customer`,
for teams that keep report logic as SQL text: the inputs are registered as
views, the report size is a named parameter (``LIMIT :n``), and the IP-range
lookup explodes ranges over address bins in SQL so the join stays an
equi-join rather than a nested loop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.plans.ingest import conversions_for
from marketlake.plans.reports import DEFAULT_N, DEFAULT_RUN_DATE, publish, validate_n
from marketlake.sources.tables import read_table

#: Products with most different buyers in a period.
PRODUCT_BUYERS_SQL = """
SELECT b.product_id, p.name, b.buyers
FROM (SELECT s.product_id, count(DISTINCT o.customer_document_number) AS buyers
      FROM `order` o JOIN sales s ON s.order_id = o.id
      WHERE o.order_datetime >= CAST(:from_date AS TIMESTAMP_NTZ)
        AND o.order_datetime < CAST(:to_date AS TIMESTAMP_NTZ)
      GROUP BY s.product_id) b
JOIN (SELECT id, min(name) AS name FROM product GROUP BY id) p ON p.id = b.product_id
WHERE b.buyers > 0
ORDER BY b.buyers DESC, b.product_id
LIMIT :n
"""

POPULAR_PRODUCTS_BY_CUSTOMER_SQL = """
WITH login_ips AS (
  SELECT DISTINCT ipnumber FROM {requests} WHERE instr(path, 'login') > 0
), binned AS (
  SELECT country, ip_start, ip_end, bin
  FROM {ranges} LATERAL VIEW explode(sequence(ip_start >> 16, ip_end >> 16)) b AS bin
  WHERE ip_start <= ip_end
), top_country AS (
  SELECT b.country
  FROM login_ips l JOIN binned b
    ON (l.ipnumber >> 16) = b.bin AND l.ipnumber BETWEEN b.ip_start AND b.ip_end
  GROUP BY b.country
  ORDER BY count(DISTINCT l.ipnumber) DESC, b.country
  LIMIT 1
), lines AS (
  SELECT order_id, product_id,
         CASE WHEN regexp_replace(quantity, '^\\\\s+|\\\\s+$', '') RLIKE '^[+-]?[0-9]+$'
              THEN try_cast(regexp_replace(quantity, '^\\\\s+|\\\\s+$', '') AS INT) END AS qty
  FROM {lines}
), names AS (
  SELECT id, min(name) AS name FROM {products} GROUP BY id
), per_customer AS (
  SELECT c.document_number, l.product_id, c.country, sum(l.qty) AS quantity
  FROM lines l
  JOIN (SELECT DISTINCT id, customer_document_number FROM {orders}) o ON l.order_id = o.id
  JOIN (SELECT DISTINCT document_number, country FROM {customers}) c
    ON o.customer_document_number = c.document_number
  JOIN top_country t ON c.country = t.country
  WHERE l.qty IS NOT NULL
  GROUP BY c.document_number, l.product_id, c.country
)
SELECT n.name, CAST(p.quantity AS BIGINT) AS quantity, p.country
FROM per_customer p JOIN names n ON p.product_id = n.id
ORDER BY p.quantity DESC, p.product_id, p.document_number
LIMIT :n
"""


def popular_products_by_customer_sql(requests: DataFrame, ranges: DataFrame, lines: DataFrame,
                                     orders: DataFrame, customers: DataFrame,
                                     products: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    n = validate_n(n)
    spark = requests.sparkSession
    suffix = uuid.uuid4().hex[:8]
    views = {}
    for name, df in (("requests", requests), ("ranges", ranges), ("lines", lines),
                     ("orders", orders), ("customers", customers), ("products", products)):
        view = f"{name}_{suffix}"
        df.createOrReplaceTempView(view)
        views[name] = view
    return spark.sql(POPULAR_PRODUCTS_BY_CUSTOMER_SQL.format(**views), args={"n": n})


def sql_report(tables: dict[str, DataFrame], text: str, parameters: dict) -> DataFrame:
    """The rows of ``text``. ``tables`` are temporary views while it is analysed, so their
    names replace views of the same name in the session."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(text, args=parameters)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


def run_sql_report(spark: SparkSession, source_dir: str, text: str = PRODUCT_BUYERS_SQL,
                   report: str = "product_buyers", run_date: str = DEFAULT_RUN_DATE,
                   lake_dir: str | None = None, report_dir: str | None = None,
                   **parameters) -> DataFrame:
    """Run ``text`` over the lake tables and publish its rows as the dated report ``report``."""
    if text == PRODUCT_BUYERS_SQL:
        parameters = {"from_date": "2022-05-01", "to_date": "2022-08-01", "n": DEFAULT_N} | parameters
    tables = {lake: read_table(spark, source_dir, name).withColumns(conversions_for(name))
              for name, lake in schemas.SOURCE_TO_LAKE.items()}
    return publish(spark, report, sql_report(tables, text, parameters), run_date, lake_dir, report_dir)
