import pytest
from pyspark.errors import PySparkException

from kinfold import KeyedTable, KinfoldError
from kinfold.sources import commits, keyed_table
from tests.helpers import measured, rows, table, vertex_table


def counter_table(*pairs):
    return table(pairs, "id bigint, n bigint")


@pytest.fixture
def stored(spark, tmp_path):
    counters = KeyedTable(spark, tmp_path, ["id"])
    counters.replace(counter_table((1, 10), (2, 20)))
    return counters


def test_read_returns_latest_row_per_key_before_and_after_compaction(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 2)
    first_version = stored.read()
    expected = {1: 10, 2: 20}
    for step in range(4):
        patch = {1: -step, step + 3: None}
        stored.upsert(counter_table(*patch.items()).select("n", "id"))
        expected |= patch
        reopened = KeyedTable(spark, stored.path)
        assert rows(reopened.read()) == sorted(expected.items())
        assert rows(reopened.read(vertex_table([1, 2, 99]))) == [(1, -step), (2, 20)]
    assert len({file.rpartition("/")[0] for file in stored.read().inputFiles()}) == 2
    assert rows(first_version) == [(1, 10), (2, 20)]


def test_small_patches_are_compacted_without_rewriting_large_base(stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 2)
    stored.replace(counter_table(*((v, 0) for v in range(100))))
    base_files = set(stored.read().inputFiles())
    for step in (1, 2, 3):
        stored.upsert(counter_table((0, step), (step, step)))
    files = set(stored.read().inputFiles())
    assert base_files < files and len({file.rpartition("/")[0] for file in files}) == 2
    assert rows(stored.read().filter("n > 0")) == [(0, 3), (1, 1), (2, 2), (3, 3)]


def test_failed_write_leaves_table_unchanged(spark, stored):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id", "if(id = 99, raise_error('lost'), id) AS n"
    )
    with pytest.raises(PySparkException):
        stored.upsert(failing_df)
    assert rows(KeyedTable(spark, stored.path).read()) == [(1, 10), (2, 20)]


def test_add_is_idempotent_per_batch_id(spark, stored):
    for batch_id in (0, 0, 1, 0):
        KeyedTable(spark, stored.path).add(
            counter_table((1, 1), (1, 2), (3, -1)), batch_id
        )
    assert rows(KeyedTable(spark, stored.path).read()) == [(1, 16), (2, 20), (3, -2)]


def test_inserting_existing_keys_creates_no_new_version(stored):
    assert stored.insert_new(counter_table((2, 0), (3, 30), (3, 30))) == 1
    assert stored.insert_new(counter_table((3, 0))) == 0
    stored.create_if_absent(counter_table())
    assert (stored.version, rows(stored.read())) == (2, [(1, 10), (2, 20), (3, 30)])


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_with_stored_left_joins_latest_values_by_key(
    configure, stored, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    stored.upsert(counter_table((1, 5), (3, 30)))
    stored.upsert(counter_table((3, None)))
    joined_df = stored.with_stored(
        counter_table((None, 0), (1, 0), (2, 0), (3, 0), (4, 0))
    )
    assert rows(joined_df.select("id", "_stored.n")) == [
        (None, None),
        (1, 5),
        (2, 20),
        (3, None),
        (4, None),
    ]
    assert stored.with_stored(counter_table()).isEmpty()
    assert (
        stored.insert_new(counter_table((None, 0), (2, 0), (3, 0), (4, 0), (4, 0))) == 2
    )


def test_add_does_not_rescan_large_batch_to_count_keys(spark, stored):
    stored.replace(spark.range(100_000).selectExpr("id", "1L AS n"))
    with measured(spark) as metrics:
        stored.add(
            spark.range(20_000).selectExpr("id * 5 AS id", "1L AS n"), batch_id=0
        )
    assert metrics["read"] < 100_000 + 3.5 * 20_000
    assert rows(stored.read().groupBy("n").count()) == [(1, 80_000), (2, 20_000)]


def test_small_lookup_skips_pages_when_key_count_is_overestimated(spark, stored):
    stored.replace(spark.range(100_000).selectExpr("id", "1L AS n"))
    with measured(spark) as metrics:
        assert rows(stored.read(vertex_table(range(5)), n_values=6)) == [
            (v, 1) for v in range(5)
        ]
    assert metrics["read"] < 50_000


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, stored):
    KeyedTable(spark, stored.path).upsert(counter_table((1, 11)))
    with pytest.raises(FileExistsError):
        stored.upsert(counter_table((1, 12)))
    assert rows(KeyedTable(spark, stored.path).read()) == [(1, 11), (2, 20)]


def test_small_update_scans_small_fraction_of_large_table(spark, stored):
    stored.replace(
        spark.range(3_000_000).selectExpr("id * 7919 % 3000000 AS id", "1L AS n")
    )
    with measured(spark) as metrics:
        stored.add(counter_table((5, 1), (2_900_000, 2)), batch_id=0)
    assert 0 < metrics["read"] < 0.02 * 3_000_000
    assert rows(stored.read(vertex_table([4, 5, 2_900_000, None]))) == [
        (4, 1),
        (5, 2),
        (2_900_000, 3),
    ]


def test_large_lookup_prunes_files_by_key_range(spark, stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 2000)
    stored.replace(
        spark.range(300_000).selectExpr("id * 7919 % 300000 AS id", "1L AS n")
    )
    lookup_keys = [
        v for start in (0, 123_456, 299_000) for v in range(start, start + 1000)
    ]
    stored.add(counter_table(*((v, 1) for v in lookup_keys[::2])), batch_id=0)
    result_df = KeyedTable(spark, stored.path).read(
        vertex_table([*lookup_keys, *lookup_keys, -1, 300_000, None])
    )
    with measured(spark) as metrics:
        assert rows(result_df) == [(v, 2 - v % 2) for v in lookup_keys]
    assert metrics["read"] < 0.05 * 300_000
    assert rows(stored.read(vertex_table([-1]))) == []
    assert stored.read().count() == 300_000


def test_lookup_finds_hot_key_spanning_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 10)
    pair_table = KeyedTable(spark, tmp_path, ["id", "n"])
    pair_table.replace(
        spark.range(900).selectExpr("if(id % 3 = 0, 450, id) AS id", "id AS n")
    )
    lookup_keys = [(1, 1), *((450, n) for n in range(0, 900, 3)), (899, 899)]
    assert rows(pair_table.read(counter_table(*lookup_keys, (450, 1)))) == lookup_keys


def test_expiry_bounds_directory_count_and_preserves_retained_versions(
    spark, tmp_path, stored, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 1)
    for batch_id in range(7):
        previous_version = stored.read()
        stored.add(counter_table((1, 1)), batch_id)
        stored.upsert(counter_table())
        keyed_table.expire_tables_under(spark, str(tmp_path.parent), keep_versions=2)
        assert rows(previous_version) == [(1, 10 + batch_id), (2, 20)]
        assert len(list((tmp_path / "data").iterdir())) <= 3
    reopened = KeyedTable(spark, tmp_path)
    assert (reopened.version, rows(reopened.read())) == (8, [(1, 17), (2, 20)])


def test_expiry_preserves_directories_from_previous_runs(tmp_path, stored, monkeypatch):
    monkeypatch.setattr(commits, "_staged", {})
    stored.replace(counter_table((3, 30)))
    stored.expire()
    assert len(list((tmp_path / "data").iterdir())) == 2


def test_rejects_key_mismatch_schema_mismatch_and_missing_table(spark, stored):
    with pytest.raises(KinfoldError, match="has the key"):
        KeyedTable(spark, stored.path, ["n"])
    with pytest.raises(KinfoldError, match="has the columns"):
        stored.upsert(vertex_table([1]))
    with pytest.raises(KinfoldError, match="no table"):
        KeyedTable(spark, f"{stored.path}/elsewhere")
