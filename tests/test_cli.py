"""End-to-end tests that run CLI commands in sequence on a small synthetic bank dataset."""

import csv
import json
import uuid
from pathlib import Path

import pytest

from churnlake import cli
from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from tests.samples import (
    TODAY,
    FileFeed,
    ago,
    make_event,
    payload,
)

RUN_DATE_ARGS = ("--run-date", TODAY)
CUSTOMER_LINES = [
    "C1,Ana,1990-01-01,F,Lima,Premium,2020-01-01",
    "C2,Eva,1980-01-01,F,Ica,Joven,2020-01-01",
]
TRANSACTION_LINES = [
    "C1,2024-01-10,compra,100,0,app",
    "C1,2024-12-10,compra,20,0,app",
    "C1,2024-12-11,retiro,5.50,0,cajero",
    "C2,2024-10-16,compra,S/ 200,0,app",
]


class CliRunner:
    """Run CLI commands against one lake, each with an empty catalog to simulate a new process."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.landing = str(folder / "landing")

    def run(self, *args) -> None:
        lake_args = [
            "--lake",
            self.folder / "lake",
            "--name",
            f"cli_{uuid.uuid4().hex[:12]}",
        ]
        cli.main([str(arg) for arg in (*lake_args, *args)])

    def rows(self, *args) -> list[list[str]]:
        results_dir = self.folder / f"results-{uuid.uuid4().hex}"
        self.run(*args, "--results", results_dir)
        lines_per_file = [
            path.read_text().splitlines()[1:]
            for path in sorted(results_dir.glob("*.csv"))
        ]
        return [row for lines in lines_per_file for row in csv.reader(lines)]

    def write(self, name: str, *lines: str) -> Path:
        path = self.folder / name
        path.write_text("\n".join(["header", *lines]))
        return path


@pytest.fixture
def shell(spark, tmp_path) -> CliRunner:
    return CliRunner(tmp_path)


def test_builds_layers_with_individual_commands(shell):
    shell.run(
        "load",
        "--input",
        shell.write(CUSTOMERS.file_name, *CUSTOMER_LINES),
        *RUN_DATE_ARGS,
    )
    export_path = shell.write("export.csv", *TRANSACTION_LINES)
    shell.run(
        "land",
        "--input",
        export_path,
        "--file-name",
        TRANSACTIONS.file_name,
        *RUN_DATE_ARGS,
    )
    shell.run("type", "--table-name", TRANSACTIONS.name, *RUN_DATE_ARGS)
    for command in ("quarantine", "unify", "model", "audit"):
        shell.run(command, *RUN_DATE_ARGS)
    assert dict(shell.rows("report", "dashboard", *RUN_DATE_ARGS)) == {
        "Total Clientes": "2.00",
        "Clientes Activos": "4.00",
        "Clientes Abandonados (60+ dias)": "1.00",
        "Clientes Reactivados": "1.00",
        "Monto Total Transaccionado (Dic 2024)": "325.50",
    }

    backfill_path = shell.write(TRANSACTIONS.file_name, "C1")
    shell.run("land", "--input", backfill_path, "--run-date", ago(1))
    shell.run("backfill", "--table-name", TRANSACTIONS.name)
    partition_stats = shell.rows("stats", "--table-name", TRANSACTIONS.name)
    assert [(row[1], row[4]) for row in partition_stats] == [
        (str(ago(1)), "1"),
        (str(TODAY), "4"),
    ]
    with pytest.raises(SystemExit, match="differ between layers: 1"):
        shell.run("audit", *RUN_DATE_ARGS)


EXPECTED_REPORT_LINES = {
    "customer-preview": ["C1,Ana,34,Premium", "C2,Eva,44,Joven"],
    "segment-sizes": ["Joven,1", "Premium,1"],
    "churn-list": ["C2,Eva,Joven,60,2024-10-16,1,200.00"],
    "top-churned": ["C2,Eva,Joven,60,2024-10-16,1,200.00"],
    "churn-by-segment": ["Joven,1,60.0,200.0,2024-10-16"],
    "churn-summary": ["1,60.0,Joven,1"],
    "reactivations": ["C1,Ana,Premium,335,2024-12-10,2,25.50"],
    "reactivation-summary": ["1,1,335.0,2.0,25.5"],
    "dashboard": [
        "Total Clientes,2.00",
        "Clientes Activos,4.00",
        "Monto Total Transaccionado (Dic 2024),325.50",
        "Clientes Abandonados (60+ dias),1.00",
        "Clientes Reactivados,1.00",
    ],
}


def test_bucket_ingest_refreshes_model_and_restate_applies_erasure(
    spark, shell, capsys
):
    shell.write(CUSTOMERS.file_name, *CUSTOMER_LINES)
    shell.write(TRANSACTIONS.file_name, *TRANSACTION_LINES)
    events_dir = shell.folder / "events"
    file_names = [CUSTOMERS.file_name, TRANSACTIONS.file_name]
    notifications = [
        make_event(n, f"{TODAY} 08:00", payload(name))
        for n, name in enumerate(file_names)
    ]
    FileFeed(spark, events_dir, "upload_events").add(notifications)
    source_args = [
        "--landing",
        shell.folder,
        "--bucket",
        "central",
        "--events",
        events_dir,
    ]
    shell.run("ingest", *source_args, "--refresh-model")
    assert len(shell.rows("report", "churn-list", *RUN_DATE_ARGS)) == 1

    shell.run("erase", "--ids", shell.write("ids.csv", "c2"))
    shell.run("restate")
    assert capsys.readouterr().out.splitlines()[-1] == str(TODAY)
    assert shell.rows("report", "churn-list", *RUN_DATE_ARGS) == []
    shell.run("reports", "--into", shell.folder / "reports", *RUN_DATE_ARGS)
    assert len(list((shell.folder / "reports").iterdir())) == 6
