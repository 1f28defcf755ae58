"""Physical plans keep the properties the jobs rely on at scale."""

from marketlake.plans import  weblog
from marketlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_parse_runs_without_python(spark, data_root):
    raw = read_table(spark, str(data_root / "sf0.001"), "access_log")
    plan = _plan(weblog.requests(raw))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan
