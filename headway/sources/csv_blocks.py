"""CSV files read by many tasks, also when values hold line breaks.

A line break ends a record unless it lies inside quotes, and whether a place in the middle
of a file does depends on everything before it. So a large file is read twice. First each
block is scanned under both assumptions, that it starts inside or outside quotes, and says
how it would end. From the first block on, this settles the start of every other. Then
each block is parsed from its first whole record to the end of the record it ends in.

Values stay as written: text with its line breaks, doubled quotes as one. An empty field
is NULL, an empty one in quotes is an empty string. Short records end in NULLs, surplus
fields are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

from headway.sources.files import arrow_fs, qualified

BLOCK_BYTES = 32 << 20
BOM = b"\xef\xbb\xbf"

_VALUE = rb'(?:"(?:[^"]++|"")*+"[^,\n]*+|(?!")[^,\n]*+)'
_MORE = rb"(?:," + _VALUE + rb")*+\n"
RECORD = re.compile(_VALUE + _MORE)
RECORDS = re.compile(rb"(?:" + _VALUE + _MORE + rb")*+")
# The rest of a record from inside a quoted value on.
REMAINDER = re.compile(rb'(?:[^"]++|"")*+"[^,\n]*+' + _MORE)


@dataclass
class CsvFile:
    """A file with the place where its first record starts, after the header."""

    path: str
    first: int = 0

    def __post_init__(self) -> None:
        filesystem, name = arrow_fs(self.path)
        self.source = filesystem.open_input_file(name)
        self.size = self.source.size()

    def read(self, start: int, end: int) -> bytes:
        """Bytes from `start` to `end`; a last line without a line break gets one."""
        data = self.source.read_at(max(min(end, self.size) - start, 0), start)
        return data + b"\n" if end >= self.size and data and not data.endswith(b"\n") else data

    def line_start(self, at: int) -> int:
        """Where the first line that starts at or after `at` does."""
        if at <= self.first:
            return self.first
        at -= 1
        while at < self.size:
            piece = self.source.read_at(1 << 16, at)
            found = piece.find(b"\n")
            if found >= 0:
                return at + found + 1
            at += len(piece)
        return self.size

    def record_at(self, start: int) -> bytes:
        """The whole record that starts at `start`; quotes left open end with the file."""
        length = 1 << 16
        while True:
            data = self.read(start, start + length)
            if whole := RECORD.match(data):
                return whole.group()
            if start + length >= self.size:
                return data + b'"\n' if data else data
            length *= 4


def ends_inside(data: bytes, inside: bool) -> bool:
    """Whether lines that start inside quotes, or outside, end inside."""
    if inside:
        rest = REMAINDER.match(data)
        return rest is None or RECORDS.match(data, rest.end()).end() < len(data)
    return RECORDS.match(data).end() < len(data)


def block_records(file: CsvFile, start: int, end: int, inside: bool) -> bytes:
    """All records that start in lines from `start` to `end`, the last one to its end."""
    first, last = file.line_start(start), file.line_start(end)
    data, skipped = file.read(first, last), 0
    if inside:
        rest = REMAINDER.match(data)
        if rest is None:
            return b""
        skipped = rest.end()
    whole = RECORDS.match(data, skipped).end()
    records = data[skipped:whole]
    return records + file.record_at(first + whole) if whole < len(data) else records


def parse(data: bytes, width: int) -> pa.Table:
    """Records as `width` text columns named 0, 1, and so on."""
    try:
        data.decode()
    except UnicodeDecodeError:
        data = data.decode(errors="replace").encode()
    names = [str(n) for n in range(width)]
    uneven: list[csv.InvalidRow] = []

    def put_aside(row: csv.InvalidRow) -> str:
        uneven.append(row)
        return "skip"

    def table(text: bytes, columns: list[str]) -> pa.Table:
        return csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(use_threads=False, block_size=len(text) + 1, column_names=columns),
            csv.ParseOptions(newlines_in_values=True, invalid_row_handler=put_aside),
            csv.ConvertOptions(
                column_types=dict.fromkeys(columns, pa.string()), null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
            ),
        )

    schema = pa.schema([(name, pa.string()) for name in names])
    parts = [table(data, names)] if data.strip(b"\r\n") else [schema.empty_table()]
    for row in uneven.copy():
        fields = table(row.text.encode() + b"\n", [str(n) for n in range(row.actual_columns)]).to_pylist()[0]
        parts.append(pa.Table.from_pylist([{name: fields.get(name) for name in names}], schema))
    return pa.concat_tables(parts)


def read_csv(spark: SparkSession, path: str, columns: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The named columns of one CSV file as text; columns that it lacks are NULL.

    The first record names the columns. Spaces around names and a byte-order mark do not count.
    """
    path = qualified(spark, path)
    file = CsvFile(path)
    header = file.record_at(0)
    first = len(header)
    fields = csv.read_csv(pa.BufferReader(header.removeprefix(BOM)), csv.ReadOptions(autogenerate_column_names=True)) if header.strip() else []
    names = [str(field[0].as_py() or "").strip() for field in (fields.columns if fields else [])]
    places = [names.index(column) if column in names else None for column in columns]
    width = len(names)
    bounds = [(start, start + block_bytes) for start in range(first, file.size, block_bytes)]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How each block ends after a start outside quotes, and inside."""
        here = CsvFile(path, first)
        for batch in batches:
            for block in batch.to_pylist():
                data = here.read(here.line_start(block["start"]), here.line_start(block["end"]))
                yield pa.RecordBatch.from_pylist([{"start": block["start"], "outside": ends_inside(data, False), "inside": ends_inside(data, True)}])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = CsvFile(path, first)
        for batch in batches:
            for block in batch.to_pylist():
                table = parse(block_records(here, block["start"], block["end"], block["inside"]), width)
                nothing = pa.nulls(len(table), pa.string())
                yield from pa.table([nothing if place is None else table.column(place) for place in places], names=columns).to_batches(1 << 16)

    starts_inside = [False]
    if len(bounds) > 1:
        blocks = spark.createDataFrame(bounds, "start long, end long").repartition(len(bounds))
        ends = {row.start: row for row in blocks.mapInArrow(scanned, "start long, outside boolean, inside boolean").collect()}
        for start, _ in bounds[:-1]:
            starts_inside.append(ends[start].inside if starts_inside[-1] else ends[start].outside)
    blocks = [(*bound, inside) for bound, inside in zip(bounds, starts_inside)]
    frame = spark.createDataFrame(blocks, "start long, end long, inside boolean").repartition(max(len(blocks), 1))
    return frame.mapInArrow(parsed, ", ".join(f"`{column}` string" for column in columns))
