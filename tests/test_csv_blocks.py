"""CSV files cut into blocks at any place still give every value as it was written. All values are made up."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headway.plans.schedule import refresh_from_archive
from headway.sources.csv_blocks import CsvFile, block_records, ends_inside, parse, read_csv
from headway.sources.schedule_files import member_path

values = st.none() | st.text(st.sampled_from('ab",\r\n é'), max_size=6)


def written(rows: list[list[str | None]], line_end: str) -> bytes:
    quoted = [["" if v is None else '"' + v.replace('"', '""') + '"' for v in row] for row in rows]
    return "".join(",".join(row) + line_end for row in quoted).encode()


def read_in_blocks(path: str, size: int) -> list[list[str | None]]:
    """All records, read as separate blocks of `size` bytes."""
    file, inside, found = CsvFile(path), False, []
    for start in range(0, file.size, size):
        found += [list(row.values()) for row in parse(block_records(file, start, start + size, inside), 2).to_pylist()]
        inside = ends_inside(file.read(file.line_start(start), file.line_start(start + size)), inside)
    return found


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(values, values).map(list), max_size=8), size=st.integers(1, 60), line_end=st.sampled_from(["\n", "\r\n"]))
def test_blocks_of_any_size_give_all_values(tmp_path, rows, size, line_end):
    path = tmp_path / "file.csv"
    path.write_bytes(written(rows, line_end))
    assert read_in_blocks(str(path), size) == rows


def test_uneven_records_stray_quotes_and_bad_bytes(tmp_path):
    path = tmp_path / "file.csv"
    path.write_bytes(b'a\n"x\ny",2,3\n\n5" pipe,6\n\xff,"open\nto the end')
    want = [[None, None], ["x\ny", "2"], ["5\" pipe", "6"], ["�", "open\nto the end\n"]]
    for size in (1, 7, 100):
        got = read_in_blocks(str(path), size)
        assert sorted(got, key=str) == sorted([["a", None], *want[1:]], key=str)


def test_a_file_is_read_by_many_tasks(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    rows = [[str(i), f'line one\r\n"line" {i}\n' if i % 3 else None] for i in range(500)]
    with open(f"{scratch}/stops.txt", "wb") as f:
        f.write(b"\xef\xbb\xbf" + b'id, name \r\n' + written(rows, "\r\n"))
    frame = read_csv(spark, f"{scratch}/stops.txt", ["name", "missing", "id"], block_bytes=1000)
    assert frame.rdd.getNumPartitions() > 10
    assert sorted((r.id, r.name, r.missing) for r in frame.collect()) == sorted((i, name, None) for i, name in rows)


def test_files_without_records(spark, scratch):
    for name, text in (("empty", ""), ("header", "id,name\n"), ("open", "id,name")):
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write(text)
        assert read_csv(spark, f"{scratch}/{name}.txt", ["id"]).collect() == []


def test_archive_members_keep_their_folders(spark, scratch):
    import zipfile

    from headway.sources.schedule_files import unpack_schedules

    assert member_path("a/./b.txt") == "a/b.txt"
    for bad in ("../b.txt", "a/../../b.txt", "/"):
        with pytest.raises(ValueError, match="unsafe"):
            member_path(bad)
    with zipfile.ZipFile(f"{scratch}/region.zip", "w") as z:
        for kind in ("bus", "rail"):
            z.writestr(f"{kind}/stops.txt", f"stop_id,stop_name\n1,{kind}\n")
    staged = {r.member: r.staged_path for r in unpack_schedules(spark, f"{scratch}/region.zip", f"{scratch}/staging").collect()}
    assert {m: read_csv(spark, p, ["stop_name"]).first().stop_name for m, p in staged.items()} == {"bus/stops.txt": "bus", "rail/stops.txt": "rail"}
    with pytest.raises(ValueError, match="2 folders"):
        refresh_from_archive(spark, f"{scratch}/region.zip", f"{scratch}/again", spark.createDataFrame([], "a int"), f"{scratch}/schedule")
