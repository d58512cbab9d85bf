from datetime import date
from pathlib import Path

from lodgemart import Store, jobs, load_tables
from lodgemart.cli import build_parser, main
from tests.support import row, collect_tuples


def test_job_parameters_become_typed_options():
    command = (
        "listing_search tables --check-in 2026-05-01 --guests 4 --amenities Cot Sauna"
    )
    options = build_parser().parse_args(command.split())
    assert (options.check_in, options.guests) == (date(2026, 5, 1), 4)
    assert (options.amenities, options.page_size) == (["Cot", "Sauna"], 20)


def test_help_and_docs_list_every_job():
    docs_path = Path(__file__).parents[1] / "docs" / "jobs.md"
    for text in (build_parser().format_help(), docs_path.read_text(encoding="utf-8")):
        assert all(name in text for name in jobs.__all__)


def test_prints_job_result(spark, landed, capsys):
    main(["payment_status_breakdown", landed(payment=[row("payment", 1)])])
    assert "300.00" in capsys.readouterr().out


def test_expect_empty_sets_exit_code(spark, landed):
    invalid_root = landed(booking=[row("booking", 1, check_in_date="2030-01-01")])
    assert main(["check_stay_dates", invalid_root, "--expect-empty"]) == 1
    assert main(["check_stay_dates", landed(), "--expect-empty"]) == 0


def test_job_reads_store_and_saves_result(spark, landed, out):
    with Store(spark, f"{out}/store").transaction() as transaction:
        transaction.replace(
            "payment",
            load_tables(spark, landed(payment=[row("payment", 1)]))["payment"],
        )
    main(
        f"payment_status_breakdown {out}/store --format store --save {out}/result".split()
    )
    assert collect_tuples(spark.read.parquet(f"{out}/result")) == [
        ("Completed", 1, 300)
    ]
