"""The command line: a query over a tables folder and the ingest and archive jobs."""

from __future__ import annotations

import os

from test_ingest import EPOCH, _entity, _feed

from headway.__main__ import main
from headway.sources.store import PositionStore


def test_query_from_the_command_line(spark, sf001, capsys):
    assert main(["match_routes", sf001, "--rows", "5"]) == 0
    assert "route_id" in capsys.readouterr().out


def test_ingest_then_archive_from_the_command_line(spark, scratch, capsys):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.pb", "wb") as f:
        f.write(_feed([_entity("ok", trip={"trip_id": "T"}, vehicle_id="V", timestamp=EPOCH)]).SerializeToString())
    store = f"{scratch}/store"
    assert main(["ingest", "--landing", landing, "--store", store, "--batch-key", "d1"]) == 0
    assert "1 rows stored" in capsys.readouterr().out
    assert main(["archive", "--store", store, "--archive", f"{scratch}/archive", "--as-of", "2027-03-01"]) == 0
    assert "2027-01-04" in capsys.readouterr().out
    assert PositionStore(spark, store).weeks() == []
