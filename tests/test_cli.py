"""End-to-end CLI tests, from loading an export to generating reports."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotkeeper import Warehouse
from lotkeeper.cli import main
from lotkeeper.tables import INCOMING_SALES, PRODUCTS, SALE_REQUESTS, STOCK
from tests.support.rows import (
    to_arrow_table,
    collect_sorted,
    incoming_sale,
    lot,
    product,
    request,
    update,
    write_export,
)


@pytest.fixture
def export(tmp_path):
    rows = {
        "products": [product(1)],
        "stock": [lot(1, 1, 20)],
        "sale_requests": [request(1, 1, 6)],
    }
    return write_export(tmp_path, rows)


def test_load_apply_stream_schedule_and_report(spark, export, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    io_args = ["--input", export, *warehouse_args]
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        to_arrow_table(INCOMING_SALES, [incoming_sale(50, 1, 3)]),
        tmp_path / "inbox" / "a.parquet",
    )

    main(["load", *io_args])
    main(["apply", "sale_requests", "--mode", "literal", *io_args])
    main(["stream", "take-sales", "--inbox", str(tmp_path / "inbox"), *warehouse_args])
    main(
        ["schedule", "--first-day", "2024-12-15", "--last-day", "2024-12-15", *io_args]
    )
    main(["compact", *warehouse_args])
    main(["report", "--output", str(tmp_path / "out"), *warehouse_args])

    assert "70.00" in capsys.readouterr().out
    main(["show", "update_alerts", *warehouse_args, "--version", "1"])
    assert "request" not in capsys.readouterr().out
    main(["show", "update_alerts", *warehouse_args])
    assert "request" in capsys.readouterr().out
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "stock")), "current_stock"
    ) == [(5,)]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "sales")), "units_sold"
    ) == [(9,)]


def test_restock_sell_correct_merge_and_archive(spark, tmp_path):
    rows = {
        "products": [product(1), product(2), product(3, status="inactivo")],
        "stock_updates": [update(1, 20, product_id=2)],
        "incoming_sales": [
            incoming_sale(5, 2, 3),
            incoming_sale(5, 2, 4, received_at=datetime(2025, 1, 1)),
        ],
        "sale_requests": [request(1, 2, 6)],
    }
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    as_of_args = ["--as-of", "2025-02-01"]
    io_args = ["--input", write_export(tmp_path, rows), *warehouse_args]
    for feed in (INCOMING_SALES, SALE_REQUESTS):
        (tmp_path / feed.name).mkdir()
        pq.write_table(
            to_arrow_table(feed, rows[feed.name]), tmp_path / feed.name / "a.parquet"
        )
    pq.write_table(
        pa.table({"product_id": [1, 2], "group": [7, 7]}), tmp_path / "groups"
    )

    main(["restock", *io_args])
    main(["sell", "--inbox", str(tmp_path), *warehouse_args])
    main(["correct", *io_args])
    main(["merge", "--groups", str(tmp_path / "groups"), *as_of_args, *warehouse_args])
    main(["archive", *as_of_args, *warehouse_args])
    main(["query", "sales_detail", "--output", str(tmp_path / "out"), *warehouse_args])

    assert collect_sorted(spark.read.parquet(str(tmp_path / "out")), "units_sold") == [
        (4,),
        (6,),
    ]
    warehouse = Warehouse(spark, warehouse_args[1])
    assert collect_sorted(warehouse.read(PRODUCTS), "product_id") == [(1,)]
    assert collect_sorted(warehouse.read(STOCK), "product_id", "quantity") == [(1, 11)]


def test_lists_and_runs_queries_by_name(spark, export, capsys):
    main(["queries"])
    assert "check_sale_requests" in capsys.readouterr().out
    main(["query", "check_sale_requests", "--input", export])
    assert "accepted" in capsys.readouterr().out


def test_parameterized_query_includes_newly_applied_sale(
    spark, export, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["apply", "sale_requests", "--input", export, *warehouse_args])
    for product_id, is_shown in ((1, True), (2, False)):
        main(
            [
                "query",
                "product_lookup",
                *warehouse_args,
                "--set",
                f"product_id={product_id}",
            ]
        )
        assert ("60.00" in capsys.readouterr().out) == is_shown
    main(["query", "weekly_sales", *warehouse_args, "--set", "as_of=2024-12-09"])
    assert "60.00" in capsys.readouterr().out
    with pytest.raises(ValueError, match="takes product_id"):
        main(["query", "product_lookup", *warehouse_args, "--set", "product=1"])


def test_nonexistent_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["report", "--warehouse", str(tmp_path / "nowhere")])
