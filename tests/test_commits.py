"""Changes of stored tables are seen whole or not at all."""

import pytest

from stratum.sources import filesystem, storage
from stratum.sources.commits import Change, ConcurrentChange, unused_folders
from stratum.sources.storage import StructType

SCHEMA = StructType().add("n", "long").add("day", "string")


@pytest.fixture()
def table(spark, workdir):
    class Table:
        path = f"{workdir}/table"

        def rows(self, *rows):
            return spark.createDataFrame(rows, SCHEMA)

        def stored(self, path=None):
            return sorted(map(tuple, storage.read_layer(spark, path or self.path, SCHEMA, missing_ok=True).collect()), key=str)

    return Table()


def test_rows_are_seen_after_the_commit(spark, table):
    change = Change(spark)
    assert change.append(table.rows((1, "a"), (2, None), (2, None)), table.path, "day") == 3
    assert change.append(table.rows(), table.path, "day") == 0
    change.append(table.rows((5, "a")), f"{table.path}2")
    assert table.stored() == table.stored(f"{table.path}2") == []
    change.commit()
    assert table.stored() == [(1, "a"), (2, None), (2, None)] and table.stored(f"{table.path}2") == [(5, "a")]


@pytest.mark.parametrize("last", ["list of the second table", "seal"])
def test_a_change_of_two_tables_that_stops_changes_neither(spark, table, monkeypatch, last):
    other = f"{table.path}2"
    for path in (table.path, other):
        storage.append_partitioned(table.rows((1, "a")), path, "day")
    write, wanted = filesystem.write_lines, f"{other}/_lists" if last != "seal" else f"{table.path}/_seals"

    def stop(s, path, lines):
        if path.startswith(wanted):
            raise InterruptedError
        write(s, path, lines)

    def replace_both():
        change = Change(spark)
        for path in (table.path, other):
            change.replace(table.rows((2, "b")), path, "day")
        change.commit()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_lines", stop)
        replace_both()
    assert table.stored() == table.stored(other) == [(1, "a")]
    before = storage.read_layer(spark, table.path, SCHEMA)
    replace_both()
    assert table.stored() == table.stored(other) == [(2, "b")]
    assert before.count() == 1  # a reader from before the switch finishes on the old rows
    assert len(unused_folders(spark, other)) == 1


def test_partitions_are_replaced_or_emptied(spark, table):
    storage.append_partitioned(table.rows((1, "a"), (2, "b"), (3, "c"), (4, None)), table.path, "day")
    change = Change(spark)
    change.replace_partitions(table.rows((9, "b")), table.path, "day", also=["c"])
    change.commit()
    assert table.stored() == [(1, "a"), (4, None), (9, "b")]
    assert sorted(r.n for r in storage.read_partitions(spark, table.path, SCHEMA, "day", ["a", "b", "x"]).collect()) == [1, 9]
    storage.append_partitioned(table.rows((5, "a")), table.path, "day")
    storage.overwrite_partitioned(table.rows((6, None)), table.path, "day", dynamic=True)
    assert table.stored() == [(1, "a"), (5, "a"), (6, None), (9, "b")]
    storage.overwrite_partitioned(table.rows((7, "z")), table.path, "day", dynamic=False)
    assert table.stored() == [(7, "z")]


def test_a_second_writer_fails(spark, table):
    first, second = Change(spark), Change(spark)
    for change in (first, second):
        change.append(table.rows((1, "a")), table.path, "day")
    first.commit()
    with pytest.raises(ConcurrentChange):
        second.commit()
    assert table.stored() == [(1, "a")]
