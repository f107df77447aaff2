"""End-to-end CLI tests, from loading a directory of PDFs to publishing the dashboard and searching."""

import json

from registerflow.cli import main
from registerflow.sources.web import Fetcher
from tests.documents import build_decision_list_pdf


def test_load_then_publish_then_search(spark, tmp_path, capsys):
    (tmp_path / "1_to_7_May_2024.pdf").write_bytes(
        build_decision_list_pdf((7, "Refused"), (8, "Approved"))
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(["load", str(tmp_path), *warehouse_args])
        == main(["dashboard", *warehouse_args])
        == 0
    )
    assert json.loads((tmp_path / "warehouse/dashboard.json").read_bytes())[
        "refusal_rate"
    ] == [50.0]

    capsys.readouterr()
    main(["search", "007", "x", *warehouse_args])
    found, malformed = map(json.loads, capsys.readouterr().out.splitlines())
    assert (found["count"], found["results"][0]["decision"]) == (1, "Refused")
    assert malformed == {"request_id": 2, "success": False, "message": "申请号应为数字"}


def test_watch_then_run_sql_then_expire(spark, tmp_path, capsys):
    (tmp_path / "downloads/north").mkdir(parents=True)
    (tmp_path / "downloads/north/1_to_7_May_2024.pdf").write_bytes(
        build_decision_list_pdf((7, "Refused"))
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(
            ["watch", str(tmp_path / "downloads"), *warehouse_args, "--tables", "grid"]
        )
        == 0
    )
    main(
        ["sql", "SELECT week, decision_text(decision) FROM lookup(7)", *warehouse_args]
    )
    assert "5月1日-7日" in capsys.readouterr().out
    assert main(["expire", *warehouse_args]) == 0


def test_named_query_is_listed_and_writes_output(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "kpi_summary" in capsys.readouterr().out
    main(
        [
            "run",
            "kpi_summary",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().total_apps > 0


def test_refresh_exits_with_error_when_publisher_is_unreachable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "registerflow.cli.Fetcher", lambda: Fetcher(lambda url, timeout: (403, None))
    )
    assert (
        main(
            [
                "refresh",
                "https://office.example/",
                "--warehouse",
                str(tmp_path),
                "--tables",
                "grid",
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "dashboard",
                "--publisher",
                "https://office.example/",
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert json.loads((tmp_path / "dashboard.json").read_bytes())["labels"] == []
