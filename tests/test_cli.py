import pytest

from fundtrail import cli
from fundtrail.schema import AMOUNT, AWARD_ID, OUTLAY, RECIPIENT
from tests.builders import csv_bytes, zip_bytes


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command_line: str) -> str:
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", ["ingest", "stream-extracts"])
def test_archive_to_award_listing_end_to_end(run, tmp_path, command):
    header = [AWARD_ID, RECIPIENT, AMOUNT, OUTLAY]
    extract = csv_bytes(
        header, ["A1", "Hill Dairy", "2500", "500"], ["A2", "Mill", "9", ""]
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/x_fy2024_transactions.zip").write_bytes(
        zip_bytes({"x.csv": extract})
    )
    run(f"{command} --loose --input {tmp_path}/in --store {tmp_path}/store")
    run(
        f"report --store {tmp_path}/store --report {tmp_path}/report --as-of 2025-12-31T12:00 --compression gzip"
    )
    assert list((tmp_path / "report/transactions").glob("*.json.gz"))
    page = run(f"browse --report {tmp_path}/report --search dairy")
    assert "$2,000" in page and "20.0%" in page and "Mill" not in page
    run(f"export-awards --report {tmp_path}/report --output {tmp_path}")
    assert list((tmp_path / "award_listing").glob("*.csv"))


@pytest.mark.parametrize(
    "command, written",
    [
        ("dashboard --kind awards --programs 10.868 --output {out}", "award_table"),
        ("export-requested --columns award_id_fain --output {out}", "extracts"),
        ("refresh --store {out}", "award_status/current"),
        ("stream-monthly --output {out}", "monthly_totals"),
        ("stream-awards --output {out}", "current"),
        ("stream-expiration --output {out}", "money_expiration"),
        ("query state_totals --save {out}/states", "states"),
    ],
)
def test_command_writes_output_table(run, data_root, tmp_path, command, written):
    run(f"{command.format(out=tmp_path)} --input {data_root}/sf0.001")
    assert list((tmp_path / written).rglob("part-*"))


def test_query_command_prints_rows(run, data_root):
    assert "percent_outlayed" in run(
        f"query cohort_outlays --input {data_root}/sf0.001"
    )


def test_missing_store_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="No fiscal year is stored"):
        run(f"report --store {tmp_path} --report {tmp_path}/report")
