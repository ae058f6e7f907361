"""End-to-end CLI tests, from text files to published results. The export lines are synthetic."""

import pytest

from reelworks import Warehouse
from reelworks.cli import JOBS, main
from tests.support import make_export_rows, rows, table, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_help(capsys):
    for arguments in ([], *([job.__name__] for job in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
        assert "usage:" in capsys.readouterr().out


def test_options_are_passed_to_job_with_correct_types(spark, make, tmp_path):
    source = make(inventory=[{}], rental=table("return_date", None))
    main(
        [
            "inventory_in_stock",
            "--source",
            source,
            "--inventory-ids",
            "1",
            "5",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, False), (5, True)]


@pytest.mark.parametrize("arguments", [["film_list"]])
def test_missing_source_or_target_raises_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--min-amount", "abc"], "invalid amount"),
        (["--min-amount", "0"], "above zero"),
        (["--published", "mistyped"], "nothing has been published at mistyped"),
        (["--database", "rentals"], "not both"),
    ],
)
def test_invalid_option_raises_usage_error(empty, capsys, options, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(["rewards_report", "--source", empty, *options])
    assert complaint in capsys.readouterr().err


def test_streaming_job_processes_available_files_and_exits(
    spark, make, tmp_path, target
):
    write_table(tmp_path / "inbox" / "0.parquet", "rental", [{}])
    main(
        [
            "top_films_stream",
            "--source",
            make(),
            "--rental-inbox",
            str(tmp_path / "inbox"),
            "--target",
            target,
        ]
    )
    assert rows(Warehouse(spark, target).read("top_films")) == [
        ("2005-03", None, 1, None, 1)
    ]
