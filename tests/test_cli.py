"""The command line runs a job over a source folder."""

from __future__ import annotations

import pytest

from wayfare.__main__ import JOBS, main


def test_cli_runs_a_job(spark, sf_small, capsys):
    main(["province_codes", sf_small, "--show", "3"])
    out = capsys.readouterr().out
    assert "province" in out and "code" in out


def test_cli_lists_every_job():
    assert {"user_features", "end_to_end_run", "stream_feature_upsert", "jdbc_roundtrip"} <= set(JOBS)


def test_cli_jdbc_needs_a_url(sf_small):
    with pytest.raises(SystemExit):
        main(["jdbc_roundtrip", sf_small])
