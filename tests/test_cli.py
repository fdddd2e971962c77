import pytest

from shelfrank import cli
from tests.support import read_parquet_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in cli.discover_jobs())


def test_job_applies_options_and_writes_output(spark, small_shop, tmp_path):
    options = ["--set", "settings.results=2", "--set", "settings.als_weight=0"]
    cli.main(
        ["personalized_search", "--data", small_shop, "--out", str(tmp_path), *options]
    )
    rows = read_parquet_rows(tmp_path / "personalized_search")
    assert {row["rank"] for row in rows} == {1, 2}
    assert max(row["final_score"] for row in rows) == 0.7


def test_prints_rows_when_output_folder_is_omitted(spark, small_shop, capsys):
    cli.main(["price_bucket", "--table", f"products={small_shop}/products.parquet"])
    assert "value_bonus" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["train_als", "--set", "als.cold_start=never"], "cold_start must be"),
        (["embed_texts"], "needs --encoder"),
        (["search_index"], "needs --set index="),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err
