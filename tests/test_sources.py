"""Tests for file I/O and table storage: lossless round trips and state after failed writes."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from decimal import Decimal
from itertools import count, groupby, takewhile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    raise_error,
    sha1,
    spark_partition_id,
)

from tallymart.months import months_before
from tallymart.sources import csv_files
from tallymart.sources.filesystem import HadoopFileSystem
from tallymart.sources.month_table import COMPLETE_MARKER, MonthTable
from tallymart.sources.scratch import latest_only, get_checkpoint_folder, staged
from tallymart.sources.snapshot_table import SnapshotTable
from tallymart.sources.tables import TABLE_SCHEMAS, create_empty_dataframe
from tallymart.sources.task_files import run_copies
from tallymart.sources.text_files import read_lines
from tallymart.sources.totals_table import TotalsTable
from tests.support.compare import assert_same_rows
from tests.support.frames import get_file_mtimes, make_df, settings

JUNE, JULY, AUGUST = months_before("2019-09-30", 3)
SCHEMA = {"part_date": "date", "key": "string", "amount": "bigint"}


def with_failing_evaluation(df: DataFrame) -> DataFrame:
    """Return a version of the DataFrame that raises an error when evaluated."""
    return df.repartition(1).withColumn(
        "amount", raise_error("made-up failure").cast("bigint")
    )


def iter_fault_injected_copies(
    table: MonthTable, folder: Path
) -> Iterator[tuple[MonthTable, AbstractContextManager]]:
    """Yield table copies, each with a context manager that injects a file operation failure.

    The failure occurs one operation later for each copy. Stop once a run completes without it.
    """
    failed_steps = []

    @contextmanager
    def fail_after(num_operations: int) -> Iterator[None]:
        call_counter = count()

        def inject_fault(operation: Callable) -> Callable:
            def wrapper(*args: object) -> None:
                if next(call_counter) == num_operations:
                    failed_steps.append(num_operations)
                    raise InterruptedError
                operation(*args)

            return wrapper

        with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
            for name in ("touch", "move"):
                patch.setattr(
                    HadoopFileSystem,
                    name,
                    inject_fault(getattr(HadoopFileSystem, name)),
                )
            yield

    for step in takewhile(lambda step: len(failed_steps) == step, count()):
        copy_path = shutil.copytree(table.root, folder / f"copy-{step}")
        yield MonthTable(table.spark, str(copy_path), table.schema), fail_after(step)


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, multiline):
    values = [
        None,
        "",
        " a ",
        "007",
        "a,b",
        '"',
        '{"usd": 0.5, "eur": 1}',
        "back\\",
        "#",
        "null",
        "é",
    ]
    rows = list(enumerate(values + ["a\nb", "a\r\nb", "\r"] * multiline))
    csv_files.write_csv(
        make_df(spark, rows, id="int", value="string"), str(tmp_path / "out")
    )
    result_df = csv_files.read_csv(
        spark, str(tmp_path / "out"), {"id": "int", "value": "string"}, multiline
    )
    assert_same_rows(result_df, rows)


def test_csv_reads_columns_by_name_position_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text(
        'id,store,age\n007,"Mall, Old",34.0\nid,store,age\n8,,\n9,x,unknown\n'
    )
    by_name_df = csv_files.read_csv(spark, str(path), {"age": "int", "id": "string"})
    by_position_df = csv_files.read_csv_positions(
        spark, str(path), {2: ("a", "int"), 0: ("b", "string")}
    )
    for typed_df in (by_name_df, by_position_df):
        assert_same_rows(typed_df, [(34, "007"), (None, "8"), (None, "9")])
    assert csv_files.read_csv(spark, str(path)).first() == ("007", "Mall, Old", "34.0")

    path.write_text("id,store,since,share\n007,a,2019-01-01,0.5\n8,,,\n")
    inferred_df = csv_files.read_csv_inferred(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "string",
        "date",
        "double",
    ]


@pytest.mark.parametrize("header", [",a,age", "id,a,a", ",,"])
def test_positional_csv_read_allows_blank_and_duplicate_column_names(
    spark, tmp_path, header
):
    path = tmp_path / "people.csv"
    path.write_text(f"{header}\n1,x,30\n{header}\n2,y,40\n")
    fields = {0: ("id", "string"), 2: ("age", "int")}
    result_df = csv_files.read_csv_positions(spark, str(path), fields, strict=True)
    assert_same_rows(result_df, [("1", 30), ("2", 40)])


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("later_store", ["Mall", '"Mall, New"'])
def test_unclosed_quote_does_not_silently_drop_rows(
    spark, tmp_path, multiline, later_store
):
    path = tmp_path / "people.csv"
    path.write_text(f'id,store,age\n1,"Mall, O\n2,{later_store},30\n3,Mall,40\n')
    readers = {
        csv_files.read_csv: {"id": "int"},
        csv_files.read_csv_positions: {0: ("id", "int")},
    }
    for reader, columns in readers.items():
        with pytest.raises(Exception, match="FAILED_READ_FILE|Unescaped quote"):
            reader(spark, str(path), columns, multiline, strict=True).collect()
    assert_same_rows(
        csv_files.read_csv(spark, str(path), {"id": "int"}), [(1,), (2,), (3,)]
    )


def test_large_master_file_is_split_into_multiple_partitions(spark, tmp_path):
    tables_by_file = {
        csv_files.CUSTOMERS_FILE: "customers",
        csv_files.ARTICLES_FILE: "articles",
        csv_files.PURCHASES_FILE: "purchases",
    }
    for file, table_name in tables_by_file.items():
        (tmp_path / file).write_text(",".join(TABLE_SCHEMAS[table_name]) + "\n")
    with open(tmp_path / csv_files.CUSTOMERS_FILE, "a") as file:
        file.writelines(f'{i},"Mall, Old",,ACTIVE,,30,00123\n' for i in range(20_000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100KB"}):
        customers_df = csv_files.read_retail_csv(
            spark, str(tmp_path), ["articles"]
        ).customers
        partition_counts = customers_df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 5
        and sum(row["count"] for row in partition_counts) == 20_000
    )


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,age\n1,30\n")
    (tmp_path / "two.csv").write_text("age,id\n40,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_files.read_csv(
            spark, str(tmp_path), {"id": "string", "age": "int"}
        ).collect()


def test_csv_export_uses_plain_decimal_notation_and_does_not_overwrite(spark, tmp_path):
    df = make_df(spark, [(Decimal(0),)], amount="decimal(38,17)")
    csv_files.write_csv(df, str(tmp_path / "out"))
    with pytest.raises(Exception, match="already exists"):
        csv_files.write_csv(df, str(tmp_path / "out"))
    (part_file,) = tmp_path.glob("out/part-*")
    assert part_file.read_text() == "amount\n0.00000000000000000\n"


def test_sorted_csv_writes_single_file_and_overwrites_on_rerun(spark, tmp_path):
    path = tmp_path / "sorted.csv"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for num_rows in (5000, 3, 0):
            csv_files.write_sorted_csv(spark.range(num_rows), str(path), [desc("id")])
            assert path.read_text().split() == [
                "id",
                *map(str, reversed(range(num_rows))),
            ]


def test_failed_sorted_csv_overwrite_preserves_existing_file(
    spark, tmp_path, monkeypatch
):
    def copy_with_missing_part(spark, copies) -> None:
        run_copies(
            spark,
            [c._replace(sources=[*c.sources, "file:/no/such/part"]) for c in copies],
        )

    path = tmp_path / "sorted.csv"
    csv_files.write_sorted_csv(spark.range(2), str(path), [asc("id")])
    monkeypatch.setattr(csv_files, "run_copies", copy_with_missing_part)
    with pytest.raises(Exception, match="no/such/part"):
        csv_files.write_sorted_csv(spark.range(9), str(path), [asc("id")])
    assert path.read_text() == "id\n0\n1\n"


def test_read_lines_handles_hidden_files_and_special_characters(spark, tmp_path):
    folder = tmp_path / "texts [1]"
    names = ["a.txt", "_b.txt", ".c.txt", "_d=1.txt", "e[1].txt"]
    (folder / "_drafts").mkdir(parents=True)
    assert read_lines(spark, str(folder)).isEmpty()
    for name in [*names, "_drafts/f.txt"]:
        (folder / name).write_text(name)
    assert_same_rows(read_lines(spark, str(folder)), [(name,) for name in names])
    assert_same_rows(read_lines(spark, str(folder / "_b.txt")), [("_b.txt",)])


def test_read_lines_ignores_subdirectories(spark, tmp_path):
    folder = tmp_path / "my texts"
    for name in ("a.txt", "b c.txt", "drafts/d.txt", "year=2019/e.txt"):
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(f"{name}\r\n\n".encode())
    assert_same_rows(
        read_lines(spark, f"{folder}/"), [("a.txt",), ("b c.txt",), ("",), ("",)]
    )
    assert_same_rows(read_lines(spark, str(folder / "a.txt")), [("a.txt",), ("",)])


class TestMonthTable:
    ROWS = [(JUNE, "a", 1), (JULY, "a", 2), (JULY, None, 3)]

    @pytest.fixture
    def stored(self, spark, tmp_path) -> MonthTable:
        table = MonthTable(spark, str(tmp_path / "table"), SCHEMA)
        assert table.read().collect() == []
        table.replace(make_df(spark, self.ROWS, **SCHEMA), [JUNE, JULY])
        return table

    def test_replace_overwrites_only_specified_partitions(self, spark, stored):
        june_mtimes = get_file_mtimes(stored.folder_of(JUNE))
        stored.replace(
            make_df(spark, [(JUNE, "x", 0), (AUGUST, "b", 4)], **SCHEMA),
            [JULY, "2019-08-05"],
        )
        assert stored.months() == [JUNE, JULY, AUGUST]
        assert get_file_mtimes(stored.folder_of(JUNE)) == june_mtimes
        for df in (stored.read(), spark.read.parquet(stored.root).select(*SCHEMA)):
            assert_same_rows(df, [(JUNE, "a", 1), (AUGUST, "b", 4)])

    def test_read_scans_only_requested_partition(self, stored):
        july_df = stored.read(["2019-07-01"])
        assert_same_rows(july_df, self.ROWS[1:])
        assert all("part_date=2019-07-31" in path for path in july_df.inputFiles())

    def test_replace_all_keeps_rows_with_null_partition_key(self, spark, stored):
        rows = [(None, "a", 1), (AUGUST, "b", 2)]
        stored.replace_all(make_df(spark, rows, **SCHEMA))
        assert_same_rows(stored.read(), rows)

    def test_failed_replace_preserves_existing_partition(self, spark, stored):
        with pytest.raises(Exception, match="made-up failure"):
            stored.replace(
                with_failing_evaluation(make_df(spark, self.ROWS, **SCHEMA)), [JULY]
            )
        assert_same_rows(stored.read(), self.ROWS)

    def test_incomplete_partition_is_not_visible(self, spark, stored):
        Path(stored.folder_of(JULY), COMPLETE_MARKER).unlink()
        stored.replace(make_df(spark, [(AUGUST, "b", 4)], **SCHEMA), [AUGUST])
        assert stored.months() == [JUNE, AUGUST]
        stored.replace(create_empty_dataframe(spark, SCHEMA), [JULY])
        assert stored.months() == [JUNE, JULY, AUGUST]
        assert_same_rows(stored.read(), [(JUNE, "a", 1), (AUGUST, "b", 4)])

    def test_upsert_matches_null_keys_and_skips_unaffected_partitions(
        self, spark, stored
    ):
        june_mtimes = get_file_mtimes(stored.folder_of(JUNE))
        changes = [(JULY, None, 30), (AUGUST, "a", 40)]
        stored.upsert(make_df(spark, changes, **SCHEMA), ["part_date", "key"])
        assert_same_rows(stored.read(), self.ROWS[:2] + changes)
        assert get_file_mtimes(stored.folder_of(JUNE)) == june_mtimes

    def test_upsert_rejects_incomplete_partition(self, spark, stored):
        Path(stored.folder_of(JULY), COMPLETE_MARKER).unlink()
        with pytest.raises(RuntimeError, match="half-written"):
            stored.upsert(
                make_df(spark, [(JULY, "b", 1)], **SCHEMA), ["part_date", "key"]
            )

    def test_replace_is_atomic_per_partition_including_side_output(
        self, spark, stored, tmp_path
    ):
        old_df = make_df(spark, self.ROWS, **SCHEMA)
        new_df = make_df(spark, [(JUNE, "new", 9)], **SCHEMA)
        stored.replace(old_df, [JUNE, JULY], {"copy": old_df})
        states = []
        for table, fault_injection in iter_fault_injected_copies(stored, tmp_path):
            with fault_injection:
                table.replace(new_df, [JUNE, JULY], {"copy": new_df})
            rows = set(map(tuple, table.read().collect()))
            assert table.months() == [JUNE, JULY]
            assert_same_rows(table.read_side("copy", SCHEMA), rows)
            table.recover()
            assert_same_rows(spark.read.parquet(table.root).select(*SCHEMA), rows)
            states.append(rows)
        intermediate_state = {(JUNE, "new", 9), *self.ROWS[1:]}
        expected = [set(self.ROWS), intermediate_state, {(JUNE, "new", 9)}]
        assert [rows for rows, _ in groupby(states)] == expected

    def test_upsert_is_atomic_across_partitions(self, spark, stored, tmp_path):
        changes = [(JUNE, "a", 10), (JULY, "a", 20)]
        states = []
        for table, fault_injection in iter_fault_injected_copies(stored, tmp_path):
            with fault_injection:
                table.upsert(make_df(spark, changes, **SCHEMA), ["part_date", "key"])
            states.append(set(map(tuple, table.read().collect())))
        assert [rows for rows, _ in groupby(states)] == [
            set(self.ROWS),
            {*changes, self.ROWS[2]},
        ]


class TestTotalsTable:
    @pytest.fixture
    def totals(self, spark, tmp_path) -> TotalsTable:
        def sum_amounts(df: DataFrame) -> DataFrame:
            return df.groupBy("part_date", "key").agg(F.sum("amount").alias("amount"))

        return TotalsTable(spark, str(tmp_path), SCHEMA, sum_amounts, fan_in=3)

    def test_counts_batches_exactly_once_across_compaction_failure_and_replay(
        self, spark, totals
    ):
        for batch_id in range(10):
            batch_df = make_df(spark, [(JUNE, None, 10**batch_id)], **SCHEMA)
            if batch_id == 8:
                with pytest.raises(Exception, match="made-up failure"):
                    totals.add(with_failing_evaluation(batch_df), batch_id)
            totals.add(batch_df, batch_id)
            totals.add(batch_df, batch_id)
            assert_same_rows(totals.read(), [(JUNE, None, int("1" * (batch_id + 1)))])
        assert len({Path(file).parent for file in totals.read().inputFiles()}) == 2

    def test_small_batch_does_not_rewrite_large_table(self, spark, totals):
        key = sha1(col("id").cast("string"))
        totals.add(spark.range(100_000).select(lit(JUNE), key, "id").toDF(*SCHEMA), 0)
        before = get_file_mtimes(totals.root)
        totals.add(make_df(spark, [(JUNE, "a", 1)], **SCHEMA), 1)
        after = get_file_mtimes(totals.root)
        assert before.items() <= after.items()
        assert sum(path.stat().st_size for path in after.keys() - before.keys()) < 5000

    def test_read_rejects_mismatched_label(self, spark, totals):
        totals.add(create_empty_dataframe(spark, SCHEMA), 0)
        with pytest.raises(ValueError, match="EUR"):
            TotalsTable(
                spark, totals.root, SCHEMA, lambda df: df, "EUR", fan_in=3
            ).read()


def test_snapshot_can_overwrite_its_own_input_and_survives_failed_write(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for version in range(3):
        table.write(
            table.read().union(make_df(spark, [(JUNE, "a", version)], **SCHEMA)),
            version,
        )
    with pytest.raises(Exception, match="made-up failure"):
        table.write(with_failing_evaluation(table.read()), "never")
    assert table.contents() == 2
    assert_same_rows(table.read(), [(JUNE, "a", version) for version in range(3)])


def test_staged_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or get_checkpoint_folder(spark)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in staged(spark.range(3)).inputFiles()
    )


def test_latest_only_deletes_previous_checkpoint_after_each_write(spark):
    with latest_only(spark, "passes") as checkpoint:
        df = spark.range(1)
        for _ in range(3):
            df = checkpoint(df.select((col("id") + 1).alias("id")))
            assert (
                len(
                    HadoopFileSystem(spark, "/").glob(
                        f"{get_checkpoint_folder(spark)}/passes-*"
                    )
                )
                == 1
            )
        assert df.first().id == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
