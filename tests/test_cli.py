import json
import threading
import time

import pytest
from ebbtide.cli import main
from ebbtide.plans.history import TransactionHistory
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import Txn, create_df


def write_json_lines(directory, filename, *rows):
    directory.mkdir(exist_ok=True)
    (directory / filename).write_text(
        "\n".join(json.dumps(row._asdict()) for row in rows)
    )


def test_load_day_loads_only_requested_day(spark, tmp_path):
    create_df(
        spark, [Txn(1, "a", 2.0, 0, 0), Txn(2, "a", 4.0, 0, 86_400_000)]
    ).write.parquet(str(tmp_path / "in"))
    main(
        [
            "load-day",
            "1970-01-01",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "table"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "table" / "averages")).drop("arrival_day"),
        [(1, "a", 1, 2.0)],
    )


def test_restate_publishes_on_first_run_and_merges_on_later_runs(
    spark, tmp_path, capsys
):
    command = [
        "restate",
        "--input",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "table"),
    ]
    for row in (Txn(1, "a", 2.0, 10, 10), Txn(2, "a", 4.0, 5, 20)):
        create_df(spark, [row]).write.mode("append").parquet(str(tmp_path / "in"))
        main(command)
    assert json.loads(capsys.readouterr().out) == {"inserted": 1, "restated": 1}
    with pytest.raises(ValueError, match="published with a TTL"):
        main([*command, "--ttl-ms", "5"])


def test_ingest_and_merge_messages_produce_consistent_output(spark, data_dir, tmp_path):
    messages_path, txns_path = (
        str(data_dir / "sf0.001" / f"{name}.parquet")
        for name in ("txn_messages", "txns")
    )
    main(["ingest", "--input", messages_path, "--output", str(tmp_path)])
    main(
        [
            "merge-messages",
            "--input",
            messages_path,
            "--output",
            str(tmp_path / "history"),
            "--start-from",
            txns_path,
        ]
    )
    history = TransactionHistory(spark, tmp_path / "history")
    expected_df = (
        spark.read.parquet(txns_path, str(tmp_path / "transactions"))
        .select("seq")
        .distinct()
    )
    assert_rows_equal(history.read().select("seq"), collect_rows(expected_df))
    assert_rows_equal(
        history.quarantine(),
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))),
    )


def test_trained_model_scores_stream(spark, data_dir, tmp_path, capsys):
    txns_path, labels_path = (
        str(data_dir / "sf0.001" / f"{name}.parquet")
        for name in ("txns", "fraud_labels")
    )
    main(
        [
            "train-fraud",
            "--input",
            txns_path,
            "--verdicts",
            labels_path,
            "--output",
            str(tmp_path),
        ]
    )
    assert json.loads(capsys.readouterr().out)["area_under_roc"] > 0.8

    amounts = [20.0] * 10 + [400.0]
    write_json_lines(
        tmp_path / "in",
        "rows.json",
        *(Txn(n, "a", x, n * 10**7, n * 10**7) for n, x in enumerate(amounts)),
    )
    command = [
        "stream",
        "fraud",
        "--input",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "job"),
    ]
    main(
        [
            *command,
            "--model-path",
            str(tmp_path / "model"),
            "--format",
            "json",
            "--once",
        ]
    )
    scores = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "job" / "scores")).select(
                "seq", "fraud_score"
            )
        )
    )
    assert scores[9] < 0.5 < scores[10]


def test_query_writes_result(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "ttl_sweep",
            "--tables",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


@pytest.mark.parametrize(
    "command",
    [
        "stream keyed --input in --output out --ttl-ms 0",
        "stream global --input in --output out --ttl-ms -3",
        "stream global --input in",
        "stream global --input in --output /",
        "stream global --input in --output in/job",
        "stream keyed --output out",
        "stream fraud --input in --output out",
        "load-day yesterday --input in --output out",
        "query no_such_query --tables in",
    ],
)
def test_rejects_invalid_options(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
