import json

import pytest

from clickweave.cli import main
from clickweave.models.presets import preset


def test_tune_selects_first_trial_on_tie(spark, market, tmp_path, capsys):
    options = f"--preset popular --vary size=50,60 --data-dir {market.path} --run-name run --output {tmp_path}"
    main(["tune", *options.split()], spark)
    first, second = json.loads(capsys.readouterr().out)["trials"]
    assert first["recall"] == second["recall"] == pytest.approx(market.popular_recall())
    assert (first["changes"], first["best"], second["best"]) == (
        {"size": 50},
        True,
        False,
    )
