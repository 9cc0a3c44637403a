"""Tests for CSV ingestion and the cleaning CLI. All records are synthetic, and some are deliberately malformed."""

import csv
import gzip
import random

import pytest
from ticketmill.cli import JOBS, main
from ticketmill.sources.tables import read_table


def run_clean_folder(input_path, output_dir):
    return main(
        [
            "clean_folder",
            "--input-path",
            str(input_path),
            "--output-dir",
            str(output_dir),
        ]
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "does not exist"),
        ("", "is empty"),
        ("id,status\n1,Open\n", "ticket_id column"),
    ],
)
def test_clean_folder_reports_error_on_invalid_input(
    spark, tmp_path, caplog, content, message
):
    csv_path = tmp_path / "export.csv"
    if content is not None:
        csv_path.write_text(content)
    assert run_clean_folder(csv_path, tmp_path / "out") == 1
    assert message in caplog.text and not (tmp_path / "out").exists()


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
