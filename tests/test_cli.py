"""End-to-end CLI tests, from an empty directory to published reports."""

import json
from pathlib import Path

import pytest

from starwright.cli import EXIT_CHECKS_FAILED, EXIT_REFUSED, main

AS_OF_ARG = "--as-of=2025-06-30"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out.splitlines()

    return run_command


def test_end_to_end_from_seed_to_reports(run, tmp_path):
    source = tmp_path / "source"
    warehouse = tmp_path / "warehouse"
    assert '{"table_name":"fact_orders","row_count":180}' in run(
        "seed", source, warehouse, "--rows=60", AS_OF_ARG
    )

    findings = run(
        "check",
        warehouse,
        tmp_path / "quality",
        AS_OF_ARG,
        "--fail-on-error",
        exit_code=EXIT_CHECKS_FAILED,
    )
    assert [json.loads(finding)["ordinal"] for finding in findings] == list(
        range(1, 25)
    )
    assert "## 7. Cross-table consistency" in run(
        "audit", source, tmp_path / "audit", "--shop", "--html", AS_OF_ARG
    )
    report = run(
        "audit",
        source,
        tmp_path / "audit",
        "--key=orders.customer_id=customers.id",
        AS_OF_ARG,
    )
    assert any(
        line.startswith("| orders | customer_id | orphans | ERROR |") for line in report
    )
    assert len(run("paths", tmp_path / "audit", "--unused")) == 3

    panels = dict(
        line.split("\t")
        for line in run("dashboard", warehouse, tmp_path / "dashboard", AS_OF_ARG)
    )
    assert (
        json.loads(next(Path(panels["kpis"]).glob("*.json")).read_text())[
            "total_orders"
        ]
        == 180
    )
    assert run("export", warehouse, tmp_path / "export") == run(
        "paths", tmp_path / "export"
    )
    assert len(run("customers", warehouse, "example", "--limit=3")) == 3
    products = {
        line: json.loads(line)["category"] for line in run("products", warehouse)
    }
    category = next(filter(None, products.values()))
    assert run("products", warehouse, "--category", category) == [
        key for key in products if products[key] == category
    ]
    assert all(
        "Unknown" in line
        for line in run("orders", warehouse, "unknown", "--since=2022-01-01")
    )


def test_load_and_merge_extract(run, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    warehouse = tmp_path / "warehouse"
    loaded = run("load", source, warehouse)
    assert run("reconcile", source, warehouse, tmp_path / "differences") == []
    merged = run("merge", source, warehouse)
    assert json.loads(merged[-1])["row_count"] > json.loads(loaded[-1])["row_count"]
    merged_paths = run("paths", warehouse)
    compacted_paths = run("compact", warehouse)
    unchanged_paths = [
        line for line in compacted_paths if "/fact_orders/run=1-" in line
    ]
    assert (
        unchanged_paths
        and len(merged_paths) > len(compacted_paths) - len(unchanged_paths) == 7
    )
    assert run(
        "reconcile",
        source,
        warehouse,
        tmp_path / "differences",
        exit_code=EXIT_CHECKS_FAILED,
    )


def test_builtin_jobs_are_listed_and_published(spark, run, shop, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "The ten customers who spent most." in capsys.readouterr().out
    [published] = run("job", "top_customers", shop, tmp_path)
    assert spark.read.parquet(published.removeprefix("top_customers\t")).count() == 10


def test_missing_input_is_rejected_without_a_traceback(run, tmp_path):
    assert run("orders", tmp_path, exit_code=EXIT_REFUSED) == []
    assert run("load", tmp_path, tmp_path / "warehouse", exit_code=EXIT_REFUSED) == []
