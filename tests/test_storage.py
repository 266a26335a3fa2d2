from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import materialize, create_scratch_folder
from ebbtide.storage.text import write_average_lines, write_transaction_lines
from ebbtide.storage.versions import VersionedTables
from tests.support.compare import assert_rows_equal
from tests.support.feeds import Txn, create_df


def read_output_lines(output_dir):
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    )


def test_text_exports_write_expected_lines(spark, tmp_path):
    df = create_df(spark, [Txn(1, "usér", 2.0, -1, 0), Txn(2, "usér", 2.0, -1, 0)])
    write_transaction_lines(df, str(tmp_path / "plain"))
    write_transaction_lines(df, str(tmp_path / "prefixed"), prefixed=True)
    write_average_lines(
        df.selectExpr("user_id", "amount / 8e3 AS average_value"),
        str(tmp_path / "averages"),
        prefixed=True,
    )
    assert (
        read_output_lines(tmp_path / "plain")
        == ["Transaction(userId=usér, amount=2.0, timestamp=-1)"] * 2
    )
    assert (
        read_output_lines(tmp_path / "prefixed")
        == ["Transaction: Transaction(userId=usér, amount=2.0, timestamp=-1)"] * 2
    )
    assert (
        read_output_lines(tmp_path / "averages")
        == ["User Average: UserAverage(userId=usér, averageValue=2.5E-4)"] * 2
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        write_transaction_lines(
            create_df(spark, [Txn(1, "a", 2.0, 0, 0)]), str(tmp_path)
        )
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_resumes_interrupted_move(spark, tmp_path):
    folder = HadoopFolder(spark, tmp_path)
    for name in ("source/copied", "source/waiting", "target/copied", "target/moved"):
        folder.publish_text(name, "")
    folder.move("source", "target")
    assert folder.names("target") == ["copied", "moved", "waiting"]


def test_failed_update_is_not_committed(spark, tmp_path):
    tables = VersionedTables(spark, tmp_path)
    with tables.update() as update:
        update.replace("numbers", spark.range(2))
        update.facts["note"] = "first"
    with pytest.raises(PySparkException), tables.update() as update:
        update.facts["note"] = "second"
        update.replace("numbers", spark.range(5))
        update.replace(
            "broken",
            spark.range(1).selectExpr(
                "int(raise_error('failure made up for the test')) AS id"
            ),
        )
    assert tables.latest().facts == {"note": "first"}
    assert_rows_equal(tables.read("numbers"), [(0,), (1,)])


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    tables = VersionedTables(spark, tmp_path / "a folder")
    with tables.update() as update:
        update.replace(
            "rows", spark.range(0, 40, numPartitions=4).selectExpr("id", "'old' AS age")
        )
    original_files = set(tables.read("rows").inputFiles())
    with tables.update() as update:
        update.upsert(
            "rows",
            create_df(spark, [(3, "new"), (99, "new")], "id bigint, age string"),
            "id",
        )
    assert_rows_equal(
        tables.read("rows"),
        [(n, "new" if n in (3, 99) else "old") for n in [*range(40), 99]],
    )
    assert len(original_files & set(tables.read("rows").inputFiles())) == 3


def test_cleanup_removes_only_superseded_files_from_current_run(spark, tmp_path):
    with VersionedTables(spark, tmp_path).update() as update:
        update.replace("churned", spark.range(1))
    [previous_run_path] = tmp_path.glob("churned-*")
    tables = VersionedTables(spark, tmp_path)
    for n in range(6):
        with tables.update() as update:
            update.replace("churned" if n else "steady", spark.range(n + 1))
    assert previous_run_path.exists()
    assert len(list(tmp_path.glob("churned-*"))) == 4
    assert (tables.read("steady").count(), tables.read("churned").count()) == (1, 6)
