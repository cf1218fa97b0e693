from __future__ import annotations

from tablesentry.sources.requests import validate_requests

# Made-up request bodies covering valid, defaulted and broken requests.
BODIES = [
    (1, '{"project_id": "p", "dataset": "ecommerce", "table": "shop_orders"}'),
    (2, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":14,"null_rate_threshold":0.2}'),
    (3, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":"3"}'),
    (4, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":7.0}'),
    (5, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":7.5}'),
    (6, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":0}'),
    (7, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":91}'),
    (8, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","null_rate_threshold":1.5}'),
    (9, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","null_rate_threshold":"0.1"}'),
    (10, '{"project_id":"p","dataset":"ecommerce","table":null}'),
    (11, '{"project_id":"p","dataset":"ecommerce"}'),
    (12, '{"project_id":"p","dataset":"ecommerce","table":" Shop_Orders ","extra":1}'),
    (13, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":null}'),
    (14, '{"project_id":"p","dataset":"ecommerce","tab'),
    (15, '[1, 2]'),
    (16, '{"project_id":"p","dataset":"ecommerce","table":7}'),
    (17, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":true}'),
    (18, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders"} and more'),
    (19, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders"}{"table":"x"}'),
    (20, ' {"project_id":"p","dataset":"ecommerce","table":"shop_orders"}\n'),
    (22, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","note":1,"note":2}'),
    (23, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders","lookback_days":500,"lookback_days":5}'),
    (21, '{"project_id":"p","dataset":"ecommerce","table":"shop_orders"}, {}'),
]


def test_validation(spark):
    df = spark.createDataFrame(BODIES, "request_id long, body string")
    got = {r.request_id: r for r in validate_requests(df).collect()}
    valid = {k for k, r in got.items() if r.valid}
    assert valid == {1, 2, 3, 4, 9, 12, 20, 22, 23}
    assert (got[1].lookback_days, got[1].null_rate_threshold) == (7, 0.05)
    assert (got[2].lookback_days, got[2].null_rate_threshold) == (14, 0.2)
    assert got[23].lookback_days == 5
    assert got[3].lookback_days == 3 and got[4].lookback_days == 7 and got[9].null_rate_threshold == 0.1
    assert got[12].table_name == " Shop_Orders "
    for k in (5, 6, 7, 13, 17):
        assert got[k].reason == "lookback_days" and got[k].table_name is None
    assert got[8].reason == "null_rate_threshold"
    assert got[10].reason == "table" and got[11].reason == "table" and got[16].reason == "table"
    assert {got[k].reason for k in (14, 15, 18, 19, 21)} == {"body"}
