from __future__ import annotations

import re
import uuid
from pathlib import Path

import pytest

from starmart.cli import discover_jobs, main
from tests.support import SMALL_DELIVERY, write_files, write_raw_table


@pytest.fixture
def databases() -> dict[str, str]:
    return {
        layer: f"{layer}_{uuid.uuid4().hex}" for layer in ("bronze", "silver", "gold")
    }


@pytest.fixture
def options(spark, databases, tmp_path) -> list[str]:
    database_args = [f"--{layer}={name}" for layer, name in databases.items()]
    return [
        f"--warehouse={tmp_path / 'a warehouse'}",
        "--catalog=spark_catalog",
        *database_args,
    ]


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` ", guide, re.MULTILINE) == list(discover_jobs())


def test_load_cluster_and_resume(spark, options, databases, tmp_path, capsys):
    write_files(tmp_path / "landing", SMALL_DELIVERY)
    options.append(f"--gold-path={tmp_path / 'published'}")
    assert (
        main(
            [
                "load",
                f"--landing={tmp_path / 'landing'}",
                "--as-of=2025-06-01",
                *options,
            ]
        )
        == 0
    )
    assert main(["cluster", "fact_ad_performance", *options]) == 0
    assert main(["resume", *options]) == 0

    assert "No run" in capsys.readouterr().out
    assert (
        tmp_path / "published" / "fact_ad_performance" / "event_date=2025-06-01"
    ).is_dir()
    assert spark.table(f"{databases['gold']}.fact_ad_performance").count() == 6


def test_load_error_reports_failed_layer(options, tmp_path, capsys):
    assert main(["load", f"--landing={tmp_path / 'missing'}", *options]) == 1
    assert "bronze layer failed" in capsys.readouterr().err


def test_missing_input_prints_single_line_error(options, tmp_path, capsys):
    assert main(["cluster", "fact_ad_performance", *options]) == 1
    assert main(["run", "add_kpis", f"--data={tmp_path}"]) == 1
    assert len(capsys.readouterr().err.splitlines()) == 2


def test_scan_csv_reports_invalid_ids_in_archived_deliveries(spark, tmp_path, capsys):
    # The invalid ID is synthetic test data.
    write_files(tmp_path / "deliveries", {"monday/dim_users.csv": "user_id\n1\nn/a\n"})
    data_arg = f"--data={tmp_path / 'raw'}"
    assert main(["archive", f"--deliveries={tmp_path / 'deliveries'}", data_arg]) == 0
    assert main(["run", "scan_csv", data_arg]) == 0
    assert "bad_user_id" in capsys.readouterr().out


def test_run_passes_parameters_and_writes_the_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "flags")
    parameters = ["--set=name=everyone", "--set=threshold=-1", "--set=above=5"]
    main(
        [
            "run",
            "gen_random_flag",
            f"--data={awkward_dir}",
            f"--output={output_path}",
            *parameters,
        ]
    )
    assert {row.everyone for row in spark.read.parquet(output_path).collect()} == {5}


@pytest.mark.parametrize(
    "arguments",
    ["nothing", "add_kpis --set=x=1", "gen_cost --set=seed=x", "kpi_ctr --warehouse=w"],
)
def test_run_reports_invalid_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments.split(), "--data=unused"])
    assert "error" in capsys.readouterr().err


def test_stream_resumes_after_restart(spark, options, databases, tmp_path):
    feed_dir = tmp_path / "feed"
    for user_id in (1, 2, 3):
        write_raw_table(
            "raw_users", [{"user_id": user_id}], feed_dir / f"{user_id}.parquet"
        )
        assert main(["stream", "users", f"--feed={feed_dir}", *options]) == 0
    users = spark.table(f"{databases['silver']}.dim_users").collect()
    assert {row.user_id: row.dim_users_sk_id for row in users} == {1: 1, 2: 2, 3: 3}
