"""The shop's jobs as DataFrame plans.

Each module offers DataFrame -> DataFrame functions over the delivered tables
and ``run_*`` functions taking ``(spark, source_dir)`` that read the tables
from ``source_dir`` and perform the whole job, including its writes.
"""
