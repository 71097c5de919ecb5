"""The job registry and the command line."""

import tempfile

import pyarrow.parquet as pq

from strata.__main__ import main
from strata.jobs import registry


def test_command_line_runs_a_job(spark, data_dir):
    out = tempfile.mkdtemp(prefix="strata-cli-") + "/result"
    assert main(["run", "shipping_lead_times", f"{data_dir}/sf0.001", out]) == 0
    assert pq.read_table(out).num_rows > 0
