"""marketlake: a Spark-native data lake and reporting library for a B2B shop.

It loads the shop's tables (companies, products, inventory, customers, orders,
order lines), an IPv4-range-to-country table and raw web-server access logs
into typed Parquet lake tables, and computes the shop's reports and analyses
as DataFrame plans: device popularity, best sellers in the country with most
login addresses, monthly sales, data-quality checks, traffic analytics,
basket analysis and streaming versions of the ingestion and counters.

Layout:
    sources/    readers and writers (Parquet tables, CSV, text logs, JDBC, reports)
    functions/  column expressions (log grammar, IPv4 numbers, quantity text)
    operators/  reusable DataFrame operators (range join, interval islands,
                chunked ordered scans, quality checks, graph components, itemsets)
    plans/      the jobs themselves, each as DataFrame -> DataFrame functions plus
                a ``run_*`` entry taking (spark, source_dir)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
