import json

import pytest

from issuemill import cli
from issuemill.queries import get_available_queries


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_available_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_as_parquet(spark, ten_issues, tmp_path):
    cli.main(
        [
            "query",
            "priority_counts",
            ten_issues.folder,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 15


def test_report_with_custom_mapping_is_saved_and_exported(ten_issues, tmp_path, capsys):
    mapping_path = tmp_path / "mapping.json"
    columns = [["Ref", "key", "key"], ["Areas", "components", "fields.components"]]
    mapping_path.write_text(
        json.dumps({"columns": columns, "transforms": {"Areas": "name concat"}})
    )
    options = [
        "--name",
        "weekly",
        "--mapping",
        str(mapping_path),
        "--csv",
        str(tmp_path / "csv"),
    ]
    cli.main(
        ["report", ten_issues.folder, str(tmp_path), "--projects", "OPS", *options]
    )

    assert capsys.readouterr().out.strip() == str(tmp_path / "Results" / "weekly")
    (csv_path,) = tmp_path.glob("csv/by_item/*/*.csv")
    assert csv_path.read_text() == '"row_no","Ref","Areas"\n"1","OPS-1","db"\n'

    run_dir = tmp_path / "Results" / "weekly"
    cli.main(["verify", str(run_dir)])
    assert "is as it was written" in capsys.readouterr().out
    next(run_dir.glob("open/*/part-*")).unlink()
    with pytest.raises(SystemExit, match="open has n_bytes"):
        cli.main(["verify", str(run_dir)])


def test_invalid_mapping_file_exits_with_error_message(tmp_path, capsys):
    mapping_path = tmp_path / "mapping.json"
    mapping_path.write_text(json.dumps({"columns": [["Ref", "key", "key"]] * 2}))
    with pytest.raises(SystemExit):
        cli.main(["report", "unread", str(tmp_path), "--mapping", str(mapping_path)])
    assert "repeated heading 'ref'" in capsys.readouterr().err
