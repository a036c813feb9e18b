"""The command line lists every analysis with its description and writes
results only to new paths."""

import pytest

from blotter import __main__ as cli


def test_list_shows_every_analysis(capsys):
    cli.main(["--list"])
    out = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in out}
    assert names == set(cli.available())
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_writes_a_new_path_and_refuses_an_existing_one(spark, sf_small, tmp_path):
    out = str(tmp_path / "busiest")
    cli.main(["busiest_areas", sf_small, "--out", out])
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(Exception):
        cli.main(["busiest_areas", sf_small, "--out", out])
