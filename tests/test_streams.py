"""Streams over card rows landed in several files, with a restart in between.

The card table is split by landing time into files that land one after
another; late pages therefore arrive after later runs.  The final results
must equal the batch definitions whatever the trigger sizes.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from shelfprice.operators import catalog as C
from shelfprice.operators import reports
from shelfprice import schemas as S
from shelfprice.plans import  report_jobs_sql as RS
from shelfprice.sources import tables
from shelfprice.streaming.stock import StockTable, run_stock_stream
from tests.helpers import compare, duck


def _land(src: str, landing: str, parts: int, upto: int, by: str = "landed_at"):
    """Writes files 0..upto-1 of a table split into ``parts`` by a column."""
    table = pq.read_table(src).sort_by([(by, "ascending")])
    n = table.num_rows
    os.makedirs(landing, exist_ok=True)
    for i in range(upto):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk, path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def con(tiny_dir):
    return duck(tiny_dir)


@pytest.mark.parametrize("order", ["requested_at", "body"])
def test_stock_stream_restart_in_any_order(spark, tiny_dir, con, tmp_path, order):
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "stock"), str(tmp_path / "ckpt")
    src = tables.table_path(tiny_dir, "api_responses")
    _land(src, landing, 4, 2, order)
    run_stock_stream(spark, landing, root, ckpt, max_files=1)
    _land(src, landing, 4, 4, order)
    table = run_stock_stream(spark, landing, root, ckpt, max_files=1)
    assert compare(table.current(), con, RS.CURRENT_STOCK_SQL) is None
    failed, unreadable = RS.FAILED_RESPONSES_SQL, RS.MALFORMED_RESPONSES_SQL
    assert compare(table.rejects(), con, f"{failed} UNION ALL SELECT response_id, 200 AS status, body FROM ({unreadable})") is None


def test_late_and_unreadable_responses_leave_newer_stock_alone(spark, tmp_path):
    # Made-up responses of one location.
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    body = lambda quantity, price: f'{{"products":[{{"id":7,"quantity":0}},{{"id":7,"quantity":{quantity},"title":"Rye","price":{price}}}]}}'
    batches = [
        [(1, at(9), 5, [7, 8, None, 7], 200, body(3, "24.90"))],
        [(2, at(8), 5, [7], 200, body(9, "1")), (3, at(10), 5, [7], 200, '{"products":[{"id"'), (4, at(11), 5, [7], 503, None)],
        [(5, at(9), 5, [8], 200, '{"products":[]}'), (6, at(12), 6, [], 200, body(1, "2"))],
        [(7, at(13), 5, [7], 200, body(0, "3"))],
    ]
    table = StockTable(spark, str(tmp_path / "stock"))
    assert table.current().count() == table.rejects().count() == 0
    seen = []
    for k, rows in enumerate(batches):
        table.add(spark.createDataFrame(rows, S.API_RESPONSES), k)
        seen.append(sorted(tuple(r)[:2] + tuple(r)[3:] for r in table.current().collect()))
    stocked, gone = (5, 7, True, 3, "Rye", None, "24.90"), lambda i: (5, i, False, None, None, None, None)
    assert seen == [[stocked, gone(8)]] * 3 + [[gone(7), gone(8)]]
    assert sorted(r["response_id"] for r in table.rejects().collect()) == [3, 4]
