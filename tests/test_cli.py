import inspect

import pyarrow.parquet as pq
import pytest

from cardwatch import schemas
from cardwatch.cli import JOBS, build_parser, main
from cardwatch.streaming.alerts import CITY_HOP_ALERTS
from tests.support.compare import to_multiset
from tests.support.rows import (
    HEADER,
    TERMINALS,
    TODAY,
    to_arrow_table,
    make_cardholder_dimensions,
    make_transaction,
    write_tables,
)
from tests.support.workbooks import build_workbook


def test_cli_commands_run_end_to_end(spark, tmp_path, warehouse):
    tables_dir = write_tables(
        tmp_path,
        fact_transactions=[make_transaction("1")],
        dim_terminals=TERMINALS,
        **make_cardholder_dimensions(),
    )
    inbox = tmp_path / "inbox"
    feed = tmp_path / "feed"
    output = tmp_path / "output"
    for folder in (inbox, feed):
        folder.mkdir()
    (inbox / "transactions_10032024.txt").write_text(
        f"{HEADER}\n2;{TODAY} 12:30:00;1;card;;;B"
    )
    city_hop_rows = [make_transaction("3", 0, "B"), make_transaction("4", 1, "A")]
    pq.write_table(
        to_arrow_table(schemas.FACT_TRANSACTIONS, city_hop_rows), feed / "batch.parquet"
    )
    warehouse_arg = f"--warehouse={warehouse.root}"

    main(["setup", warehouse_arg, f"--start-from={tables_dir}"])
    main(
        [
            "nightly",
            warehouse_arg,
            f"--source={tables_dir}",
            f"--inbox={inbox}",
            f"--run-date={TODAY}",
        ]
    )
    main(["compact", warehouse_arg, "--max-folders=1"])
    main(
        [
            "run",
            "top_flagged_clients",
            f"--tables={warehouse.root}",
            "--places=5",
            f"--output={output}",
        ]
    )
    main(["stream", "city_hop_alerts", warehouse_arg, f"--feed={feed}"])

    assert to_multiset(
        warehouse.read(schemas.FRAUD_REPORT), "event_type", "report_dt"
    ) == {("3", TODAY): 1}
    assert to_multiset(spark.read.parquet(str(output)), "client_id", "flagged") == {
        ("client", 1): 1
    }
    assert to_multiset(warehouse.read(CITY_HOP_ALERTS), "trans_id") == {"4": 1}


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    """Create a warehouse, an inbox and a source in separate directories and return their root."""
    root = tmp_path_factory.mktemp("deployment")
    source_dir = write_tables(
        root / "source",
        fact_transactions=[make_transaction("1")],
        dim_terminals=TERMINALS,
        **make_cardholder_dimensions(),
    )
    main(
        ["setup", f"--warehouse={root}/tables", f"--start-from={source_dir}", "--copy"]
    )
    (root / "inbox").mkdir()
    (root / "inbox" / "transactions_10032024.txt").write_text(
        f"{HEADER}\n2;;1;card;;;B"
    )
    (root / "inbox" / "terminals_10032024.xlsx").write_bytes(
        build_workbook("terminals", TERMINALS[1:])
    )
    return root


def inputs_of(job: str) -> set[str]:
    return inspect.signature(JOBS[job]).parameters.keys() & {"inbox", "source"}


@pytest.mark.parametrize("job", list(filter(inputs_of, JOBS)))
def test_jobs_read_inbox_and_source_directories_without_moving_files(
    spark, deployment, tmp_path, job
):
    path_args = [
        f"--{name}={deployment / name}" for name in ("tables", *inputs_of(job))
    ]
    main(["run", job, *path_args, f"--output={tmp_path}/result"])
    assert len(list((deployment / "inbox").iterdir())) == 2
    if job == "unlisted_terminals_in_use":
        assert to_multiset(spark.read.parquet(f"{tmp_path}/result"), "terminal") == {
            "A": 1
        }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_run_date_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "fraud_report", "--tables=anywhere"])
    assert "required: --run-date" in capsys.readouterr().err
