from __future__ import annotations

from starkeep import Warehouse
from starkeep.cli import main
from starkeep.queries import catalog, dimensions_sql
from tests.support import assert_matches_sql


def test_adopts_loads_and_exports_warehouse(spark, tmp_path, awkward_folder, capsys):
    root = str(tmp_path / "warehouse")
    common_args = ["--source", awkward_folder, "--warehouse", root]
    assert main(["adopt", awkward_folder, "--warehouse", root]) == 0
    # Some existing facts fall outside the calendar range until the first load removes them.
    assert main(["load", *common_args, "--date", "19991201", "--keep-history"]) == 1
    assert "outside the calendar" in capsys.readouterr().out
    products_df = Warehouse(spark, root)["dim_products"]
    assert_matches_sql(
        products_df, dimensions_sql.SYNC_DIM_PRODUCTS_KEEP_HISTORY, awkward_folder
    )

    wider_calendar_args = ["--calendar", "01/01/1990", "01/01/2000"]
    assert (
        main(["load", *common_args, "--only", "dim_dates", *wider_calendar_args]) == 0
    )
    assert main(["resume", *common_args]) == 0
    assert main(["export", str(tmp_path), "--warehouse", root, "--format", "orc"]) == 0
    assert spark.read.orc(str(tmp_path / "dim_dates.orc")).count() == 3653
    main(["show", "load_log", "--warehouse", root])
    assert "fact_orders" in capsys.readouterr().out
    main(["compact", "fact_orders", "--warehouse", root])
    assert not Warehouse(spark, root).table("fact_orders").state().changes
    main(["sql", "SELECT count(*) FROM dim_dates", "--warehouse", root])
    assert "3653" in capsys.readouterr().out


def test_lists_and_runs_queries(spark, tmp_path, awkward_folder, capsys):
    main(["queries"])
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(catalog.queries())
    main(
        [
            "query",
            "extract_products",
            "--data",
            awkward_folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, dimensions_sql.EXTRACT_PRODUCTS, awkward_folder)
