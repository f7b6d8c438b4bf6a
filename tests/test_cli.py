import pytest
from tillworks.cli import main


@pytest.fixture
def run(warehouse, capsys):
    def run_cli(*args):
        exit_code = main([*args, "--warehouse", warehouse.root, "--env", "Trial"])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_runs_query_by_name(spark, messy_dir, capsys):
    assert main(["query", "value_repair_hints", messy_dir]) == 0
    assert "12.50" in capsys.readouterr().out


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "Sales per day and channel." in capsys.readouterr().out
